-- Child rows with a NULL or unknown parent key, per relation.
SELECT 'cargo_moves' AS child_table, 'berthings' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_atracacao IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN c.id_atracacao END) AS missing_keys
  FROM cargo_moves c LEFT JOIN (SELECT DISTINCT id_atracacao AS k FROM berthings) p ON c.id_atracacao = p.k
UNION ALL
SELECT 'berthing_times' AS child_table, 'berthings' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_atracacao IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN c.id_atracacao END) AS missing_keys
  FROM berthing_times c LEFT JOIN (SELECT DISTINCT id_atracacao AS k FROM berthings) p ON c.id_atracacao = p.k
UNION ALL
SELECT 'berthing_stoppages' AS child_table, 'berthings' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_atracacao IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_atracacao IS NOT NULL AND p.k IS NULL THEN c.id_atracacao END) AS missing_keys
  FROM berthing_stoppages c LEFT JOIN (SELECT DISTINCT id_atracacao AS k FROM berthings) p ON c.id_atracacao = p.k
UNION ALL
SELECT 'container_lines' AS child_table, 'cargo_moves' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_carga IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN c.id_carga END) AS missing_keys
  FROM container_lines c LEFT JOIN (SELECT DISTINCT id_carga AS k FROM cargo_moves) p ON c.id_carga = p.k
UNION ALL
SELECT 'cargo_waterways' AS child_table, 'cargo_moves' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_carga IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN c.id_carga END) AS missing_keys
  FROM cargo_waterways c LEFT JOIN (SELECT DISTINCT id_carga AS k FROM cargo_moves) p ON c.id_carga = p.k
UNION ALL
SELECT 'cargo_regions' AS child_table, 'cargo_moves' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_carga IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN c.id_carga END) AS missing_keys
  FROM cargo_regions c LEFT JOIN (SELECT DISTINCT id_carga AS k FROM cargo_moves) p ON c.id_carga = p.k
UNION ALL
SELECT 'cargo_rivers' AS child_table, 'cargo_moves' AS parent_table, COUNT(*) AS child_rows,
    COUNT(CASE WHEN c.id_carga IS NULL THEN 1 END) AS null_key,
    COUNT(CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN 1 END) AS missing_parent,
    COUNT(DISTINCT CASE WHEN c.id_carga IS NOT NULL AND p.k IS NULL THEN c.id_carga END) AS missing_keys
  FROM cargo_rivers c LEFT JOIN (SELECT DISTINCT id_carga AS k FROM cargo_moves) p ON c.id_carga = p.k
