-- A wait is cut wherever another call takes or leaves the berth; a piece is blocked if some other call spans it.
WITH b AS (SELECT DISTINCT id_atracacao, id_berco, CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END AS arrival,
                  CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END AS berthing,
                  CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END AS leaving
           FROM berthings WHERE id_berco IS NOT NULL),
w AS (SELECT DISTINCT id_atracacao, id_berco, arrival, berthing FROM b WHERE berthing > arrival),
o AS (SELECT DISTINCT w.*, s.id_atracacao AS other, greatest(w.arrival, s.berthing) AS a, least(w.berthing, s.leaving) AS z
      FROM w JOIN b s ON s.id_berco = w.id_berco AND s.id_atracacao IS DISTINCT FROM w.id_atracacao
       AND s.berthing < w.berthing AND s.leaving > w.arrival AND s.leaving > s.berthing),
cuts AS (SELECT id_atracacao, id_berco, arrival, berthing, a AS p FROM o UNION SELECT id_atracacao, id_berco, arrival, berthing, z FROM o),
pieces AS (SELECT *, LEAD(p) OVER (PARTITION BY id_atracacao, id_berco, arrival, berthing ORDER BY p) AS q FROM cuts),
blocked AS (SELECT id_atracacao, id_berco, arrival, berthing, SUM(epoch(q) - epoch(p)) / 3600.0 AS hours FROM pieces c
            WHERE EXISTS (SELECT 1 FROM o WHERE o.id_atracacao IS NOT DISTINCT FROM c.id_atracacao AND o.id_berco = c.id_berco
                          AND o.arrival = c.arrival AND o.berthing = c.berthing AND o.a <= c.p AND o.z >= c.q)
            GROUP BY ALL),
n AS (SELECT id_atracacao, id_berco, arrival, berthing, COUNT(DISTINCT other) AS others FROM o GROUP BY ALL)
SELECT w.*, (epoch(w.berthing) - epoch(w.arrival)) / 3600.0 AS wait_hours, COALESCE(hours, 0.0) AS blocked_hours,
       wait_hours - blocked_hours AS free_hours, COALESCE(others, 0) AS blocking_calls
FROM w LEFT JOIN blocked x ON x.id_atracacao IS NOT DISTINCT FROM w.id_atracacao AND x.id_berco = w.id_berco
                          AND x.arrival = w.arrival AND x.berthing = w.berthing
       LEFT JOIN n ON n.id_atracacao IS NOT DISTINCT FROM w.id_atracacao AND n.id_berco = w.id_berco
                  AND n.arrival = w.arrival AND n.berthing = w.berthing
