-- Count, mean, median and maximum waiting hours per port and year.
WITH b AS (SELECT id_atracacao, porto_atracacao, TRY_CAST(ano AS INTEGER) AS year
           FROM (SELECT DISTINCT id_atracacao, porto_atracacao, ano FROM berthings)),
w AS (SELECT DISTINCT id_atracacao, (CASE WHEN (CASE WHEN isnan(TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE) END) END) AS wait FROM (SELECT DISTINCT * FROM berthing_times)),
p AS (SELECT b.porto_atracacao, b.year, w.wait FROM b JOIN w ON b.id_atracacao = w.id_atracacao
      WHERE b.year IS NOT NULL AND w.wait IS NOT NULL)
SELECT porto_atracacao, year, COUNT(*) AS calls, AVG(wait) AS mean_wait, median(wait) AS median_wait, MAX(wait) AS max_wait
FROM p GROUP BY porto_atracacao, year
