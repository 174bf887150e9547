-- Each distinct call with its hours in port, the median of its port and the difference.
WITH c AS (SELECT DISTINCT id_atracacao, numero_do_imo, porto_atracacao, (CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END) AS arrival,
                  (CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END) AS unberthing
           FROM berthings),
h AS (SELECT *, (epoch(unberthing) - epoch(arrival)) / 3600.0 AS turnaround_hours FROM c WHERE unberthing >= arrival),
m AS (SELECT *, median(turnaround_hours) OVER (PARTITION BY porto_atracacao) AS port_median_hours FROM h)
SELECT *, turnaround_hours - port_median_hours AS excess_hours FROM m
