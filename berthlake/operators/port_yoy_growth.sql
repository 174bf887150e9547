-- Each port's yearly gross tonnes with the previous year's and the growth.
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
, p AS (SELECT porto_atracacao, year, COALESCE(SUM(tonnes), 0) AS gross_tonnes
       FROM t WHERE porto_atracacao IS NOT NULL GROUP BY porto_atracacao, year)
SELECT a.porto_atracacao, a.year, a.gross_tonnes, b.gross_tonnes AS prev_tonnes,
  CASE WHEN b.gross_tonnes IS NOT NULL AND b.gross_tonnes <> 0 THEN a.gross_tonnes / b.gross_tonnes - 1 END AS growth
FROM p a LEFT JOIN p b ON a.porto_atracacao = b.porto_atracacao AND a.year - 1 = b.year
