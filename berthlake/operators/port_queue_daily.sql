-- Waits for a berth per port and day; the peak is looked up at every moment a wait starts or a day begins.
WITH w AS (SELECT DISTINCT porto_atracacao, id_atracacao, (CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END) AS a,
                  (CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END) AS z
           FROM berthings WHERE porto_atracacao IS NOT NULL),
d AS (SELECT porto_atracacao, CAST(day AS DATE) AS day, greatest(a, day) AS a, least(z, day + INTERVAL 1 DAY) AS z
      FROM (SELECT *, unnest(generate_series(date_trunc('day', a), z - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day FROM w WHERE z > a)),
peak AS (SELECT porto_atracacao, day, MAX(n) AS peak FROM (
           SELECT x.porto_atracacao, x.day, x.a, COUNT(*) AS n
           FROM (SELECT DISTINCT porto_atracacao, day, a FROM d) x
           JOIN d y ON y.porto_atracacao = x.porto_atracacao AND y.day = x.day AND y.a <= x.a AND x.a < y.z
           GROUP BY x.porto_atracacao, x.day, x.a) GROUP BY porto_atracacao, day)
SELECT porto_atracacao, day, COUNT(*) AS waits, any_value(peak) AS peak_waiting, SUM(epoch(z) - epoch(a)) / 3600.0 AS waiting_hours
FROM d JOIN peak USING (porto_atracacao, day) GROUP BY porto_atracacao, day
