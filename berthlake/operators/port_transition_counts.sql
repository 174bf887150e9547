-- Direct port-to-port vessel transitions.
WITH c AS (SELECT DISTINCT trim(numero_do_imo) AS numero_do_imo, id_atracacao, porto_atracacao,
             (CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END) AS arrival FROM berthings),
c2 AS (SELECT * FROM c WHERE numero_do_imo IS NOT NULL AND arrival IS NOT NULL),
d AS (SELECT id_atracacao AS d_id, MAX((CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END)) AS departure FROM berthings GROUP BY id_atracacao),
s AS (SELECT c2.*, d.departure,
        ROW_NUMBER() OVER (PARTITION BY numero_do_imo ORDER BY arrival, id_atracacao, porto_atracacao) AS seq,
        LAG(porto_atracacao) OVER (PARTITION BY numero_do_imo ORDER BY arrival, id_atracacao, porto_atracacao) AS prev_port,
        LAG(departure) OVER (PARTITION BY numero_do_imo ORDER BY arrival, id_atracacao, porto_atracacao) AS prev_dep,
        LAG(arrival) OVER (PARTITION BY numero_do_imo ORDER BY arrival, id_atracacao, porto_atracacao) AS prev_arr
      FROM c2 LEFT JOIN d ON c2.id_atracacao = d.d_id)
SELECT prev_port AS from_port, porto_atracacao AS to_port, COUNT(*) AS transitions,
  COUNT(DISTINCT numero_do_imo) AS vessels, median((epoch(arrival) - epoch(prev_arr)) / 3600.0) AS median_gap_hours
FROM s WHERE prev_port IS NOT NULL AND porto_atracacao IS NOT NULL AND prev_port <> porto_atracacao
GROUP BY prev_port, porto_atracacao
