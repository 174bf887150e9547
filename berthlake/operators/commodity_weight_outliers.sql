-- Cargo far above its commodity's usual gross weight (q3 + 3 IQR).
WITH r AS (SELECT id_carga, cd_mercadoria, TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE) AS weight
           FROM (SELECT DISTINCT * FROM cargo_moves) WHERE cd_mercadoria IS NOT NULL),
f AS (SELECT * FROM r WHERE weight IS NOT NULL AND isfinite(weight)),
q AS (SELECT cd_mercadoria, quantile_cont(weight, 0.25) AS q1, quantile_cont(weight, 0.75) AS q3 FROM f GROUP BY cd_mercadoria)
SELECT f.id_carga, f.cd_mercadoria, f.weight, q.q1, q.q3 FROM f JOIN q ON f.cd_mercadoria = q.cd_mercadoria
WHERE f.weight > q.q3 + 3 * (q.q3 - q.q1)
