-- Mean operating and stay hours per navigation type and year.
WITH b AS (SELECT DISTINCT id_atracacao, tipo_de_navegacao_da_atracacao, ano FROM berthings),
t AS (SELECT DISTINCT * FROM berthing_times)
SELECT b.tipo_de_navegacao_da_atracacao, TRY_CAST(b.ano AS INTEGER) AS year, COUNT(*) AS pairs,
  AVG((CASE WHEN (CASE WHEN isnan(TRY_CAST(replace(trim(t.toperacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(t.toperacao), ',', '.') AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(replace(trim(t.toperacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(t.toperacao), ',', '.') AS DOUBLE) END) END)) AS mean_operation_hours, AVG((CASE WHEN (CASE WHEN isnan(TRY_CAST(replace(trim(t.testadia), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(t.testadia), ',', '.') AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(replace(trim(t.testadia), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(t.testadia), ',', '.') AS DOUBLE) END) END)) AS mean_stay_hours
FROM b JOIN t ON b.id_atracacao = t.id_atracacao
WHERE TRY_CAST(b.ano AS INTEGER) IS NOT NULL
GROUP BY b.tipo_de_navegacao_da_atracacao, TRY_CAST(b.ano AS INTEGER)
