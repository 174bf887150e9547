-- Amounts moved per waterway, hydrographic region and river per year.
WITH d AS (
  SELECT 'waterway' AS kind, hidrovia AS name, id_carga, valor_movimentado FROM (SELECT DISTINCT * FROM cargo_waterways)
  UNION ALL SELECT 'region', regiao_hidrografica, id_carga, valor_movimentado FROM (SELECT DISTINCT * FROM cargo_regions)
  UNION ALL SELECT 'river', rio, id_carga, valor_movimentado FROM (SELECT DISTINCT * FROM cargo_rivers)
),
cy AS (
  SELECT c.id_carga, TRY_CAST(b.ano AS INTEGER) AS year
  FROM (SELECT DISTINCT id_carga, id_atracacao FROM cargo_moves) c
  JOIN (SELECT DISTINCT id_atracacao, ano FROM berthings) b ON c.id_atracacao = b.id_atracacao
  WHERE TRY_CAST(b.ano AS INTEGER) IS NOT NULL
),
v AS (SELECT d.*, cy.year,
        TRY_CAST(replace(trim(valor_movimentado), ',', '.') AS DOUBLE) AS amt FROM d JOIN cy ON d.id_carga = cy.id_carga)
SELECT kind, name, year, COUNT(DISTINCT id_carga) AS cargo_count,
  COALESCE(SUM(CASE WHEN isnan(amt) THEN NULL ELSE amt END), 0) AS amount
FROM v GROUP BY kind, name, year
