-- A gap ends at a start that no other berthing covers, and begins at the latest end before it.
WITH s AS (SELECT DISTINCT id_berco, (CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END) AS a,
                  (CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END) AS z
           FROM berthings WHERE id_berco IS NOT NULL),
g AS (SELECT x.id_berco, x.a AS idle_end, MAX(y.z) AS idle_start
      FROM (SELECT DISTINCT id_berco, a FROM s WHERE z >= a) x
      JOIN s y ON y.id_berco = x.id_berco AND y.z >= y.a AND y.a < x.a GROUP BY x.id_berco, x.a)
SELECT id_berco, idle_start, idle_end, (epoch(idle_end) - epoch(idle_start)) / 3600.0 AS idle_hours FROM g WHERE idle_end > idle_start
