-- Calls without an IMO number belong to the only one that their captaincy number is seen with.
WITH b AS (SELECT id_atracacao, nullif(trim(numero_do_imo), '') AS imo, nullif(trim(numero_da_capitania), '') AS cap,
                  CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END AS arrival
           FROM berthings),
one AS (SELECT cap, MIN(imo) AS found FROM b WHERE cap IS NOT NULL GROUP BY cap HAVING COUNT(DISTINCT imo) = 1),
v AS (SELECT b.*, COALESCE('imo:' || imo, 'imo:' || found, 'capitania:' || b.cap) AS vessel_id FROM b LEFT JOIN one ON one.cap = b.cap)
SELECT vessel_id, COALESCE(list_sort(list(DISTINCT cap) FILTER (cap IS NOT NULL)), []) AS capitania_numbers,
       COUNT(DISTINCT id_atracacao) AS calls, COUNT(DISTINCT id_atracacao) FILTER (imo IS NULL) AS inferred_calls,
       MIN(arrival) AS first_arrival, MAX(arrival) AS last_arrival
FROM v WHERE vessel_id IS NOT NULL GROUP BY vessel_id
