-- Berthings whose distinct valid stoppages add up to more than 24 hours.
WITH s AS (SELECT id_atracacao, (CASE WHEN regexp_full_match(dtinicio, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dtinicio, '%d/%m/%Y %H:%M:%S') END) AS a, (CASE WHEN regexp_full_match(dttermino, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dttermino, '%d/%m/%Y %H:%M:%S') END) AS z FROM (SELECT DISTINCT * FROM berthing_stoppages))
SELECT id_atracacao, COUNT(*) AS stoppages, SUM(epoch(z) - epoch(a)) / 3600.0 AS total_hours
FROM s WHERE id_atracacao IS NOT NULL AND a IS NOT NULL AND z IS NOT NULL AND z >= a
GROUP BY id_atracacao HAVING SUM(epoch(z) - epoch(a)) / 3600.0 > 24
