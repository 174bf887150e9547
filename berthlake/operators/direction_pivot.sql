-- Loaded and unloaded gross tonnes side by side per port and year.
WITH c AS (SELECT DISTINCT * FROM cargo_moves),
b AS (SELECT DISTINCT id_atracacao AS b_id, porto_atracacao, ano, mes FROM berthings),
base AS (
  SELECT c.*, b.porto_atracacao, TRY_CAST(b.ano AS INTEGER) AS year,
    CASE b.mes WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
      WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'set' THEN 9
      WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END AS month,
    CASE WHEN isnan(TRY_CAST(replace(trim(c.vl_peso_carga_bruta), ',', '.') AS DOUBLE)) THEN NULL
      ELSE TRY_CAST(replace(trim(c.vl_peso_carga_bruta), ',', '.') AS DOUBLE) END AS tonnes
  FROM c JOIN b ON c.id_atracacao = b.b_id
),
t AS (SELECT * FROM base WHERE year IS NOT NULL AND month IS NOT NULL)
, p AS (SELECT porto_atracacao, year,
    SUM(CASE WHEN sentido = 'Embarcados' THEN COALESCE(tonnes, 0) ELSE 0 END) AS embarcados_tonnes,
    SUM(CASE WHEN sentido = 'Desembarcados' THEN COALESCE(tonnes, 0) ELSE 0 END) AS desembarcados_tonnes,
    SUM(CASE WHEN sentido IS NULL OR sentido NOT IN ('Embarcados', 'Desembarcados') THEN COALESCE(tonnes, 0) ELSE 0 END) AS other_tonnes
  FROM t GROUP BY porto_atracacao, year)
SELECT *, embarcados_tonnes + desembarcados_tonnes + other_tonnes AS total_tonnes FROM p
