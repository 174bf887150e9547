-- Calls and mean hours per place and month, joined to the same month a year earlier.
WITH f AS (SELECT b.id_atracacao AS id, b.sguf, b.regiao_geografica, TRY_CAST(b.ano AS INTEGER) AS year,
                  list_position(['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], b.mes) AS month,
                  round(TRY_CAST(replace(trim(t.tespera_atracacao), ',', '.') AS FLOAT), 3) AS wait, round(TRY_CAST(replace(trim(t.tatracado), ',', '.') AS FLOAT), 3) AS berthed
           FROM berthings b LEFT JOIN berthing_times t ON b.id_atracacao = t.id_atracacao),
p AS (SELECT 'state' AS level, sguf AS place, * FROM f UNION ALL SELECT 'region', regiao_geografica, * FROM f
      UNION ALL SELECT 'country', 'all', * FROM f),
c AS (SELECT level, place, year, month, COUNT(DISTINCT id) AS calls FROM p WHERE year IS NOT NULL AND month > 0 GROUP BY ALL),
w AS (SELECT level, place, year, month, AVG(wait) AS wait FROM (SELECT DISTINCT level, place, year, month, id, wait FROM p
      WHERE NOT isnan(wait)) GROUP BY ALL),
h AS (SELECT level, place, year, month, AVG(berthed) AS berthed FROM (SELECT DISTINCT level, place, year, month, id, berthed FROM p
      WHERE NOT isnan(berthed)) GROUP BY ALL),
r AS (SELECT c.*, w.wait, h.berthed FROM c
      LEFT JOIN w ON c.level = w.level AND c.place IS NOT DISTINCT FROM w.place AND c.year = w.year AND c.month = w.month
      LEFT JOIN h ON c.level = h.level AND c.place IS NOT DISTINCT FROM h.place AND c.year = h.year AND c.month = h.month)
SELECT r.level, r.place, r.year, r.month, r.calls, r.wait AS mean_wait_hours, r.berthed AS mean_berthed_hours,
       q.calls AS calls_prev_year, q.wait AS mean_wait_prev_year, q.berthed AS mean_berthed_prev_year
FROM r LEFT JOIN r q ON r.level = q.level AND r.place IS NOT DISTINCT FROM q.place AND r.month = q.month AND q.year = r.year - 1
