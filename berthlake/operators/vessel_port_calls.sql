-- Calls, ports and first and last arrival per vessel.
SELECT trim(numero_do_imo) AS numero_do_imo, COUNT(DISTINCT id_atracacao) AS calls,
  COUNT(DISTINCT porto_atracacao) AS ports, MIN((CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END)) AS first_arrival, MAX((CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END)) AS last_arrival
FROM berthings WHERE numero_do_imo IS NOT NULL GROUP BY trim(numero_do_imo)
