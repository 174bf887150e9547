-- Gross tonnes per year over every subset of direction, navigation and nature.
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
SELECT year, GROUPING(sentido, tipo_navegacao, natureza_da_carga) AS grouping_id,
  sentido, tipo_navegacao, natureza_da_carga, COUNT(DISTINCT id_carga) AS cargo_count,
  COALESCE(SUM(tonnes), 0) AS gross_tonnes
FROM t GROUP BY GROUPING SETS (
  (year, sentido, tipo_navegacao, natureza_da_carga), (year, sentido, tipo_navegacao), (year, sentido, natureza_da_carga),
  (year, sentido), (year, tipo_navegacao, natureza_da_carga), (year, tipo_navegacao), (year, natureza_da_carga), (year))
