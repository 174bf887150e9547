-- Gross weight of containerised cargo against its container-line total.
WITH c AS (SELECT id_carga, MIN((CASE WHEN isnan(TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE) END)) AS gross
           FROM (SELECT DISTINCT * FROM cargo_moves WHERE carga_geral_acondicionamento = 'Conteinerizada') GROUP BY id_carga),
l AS (SELECT id_carga, COUNT(*) AS lines, SUM((CASE WHEN isnan(TRY_CAST(replace(trim(vl_peso_carga_conteinerizada), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(vl_peso_carga_conteinerizada), ',', '.') AS DOUBLE) END)) AS line_total
      FROM (SELECT DISTINCT * FROM container_lines WHERE id_carga IS NOT NULL) GROUP BY id_carga)
SELECT c.id_carga, gross, COALESCE(lines, 0) AS lines, line_total, gross - line_total AS difference,
  CASE WHEN gross IS NOT NULL AND gross <> 0 THEN line_total / gross END AS ratio
FROM c LEFT JOIN l ON c.id_carga = l.id_carga
