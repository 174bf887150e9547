-- Exact repeats and conflicting keys per trusted table.
SELECT 'berthings' AS table_name, (SELECT COUNT(*) FROM berthings) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthings)) AS distinct_rows,
    (SELECT COUNT(*) FROM berthings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthings)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_atracacao FROM (SELECT DISTINCT * FROM berthings) WHERE id_atracacao IS NOT NULL GROUP BY id_atracacao HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'berthing_times' AS table_name, (SELECT COUNT(*) FROM berthing_times) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthing_times)) AS distinct_rows,
    (SELECT COUNT(*) FROM berthing_times) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthing_times)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_atracacao FROM (SELECT DISTINCT * FROM berthing_times) WHERE id_atracacao IS NOT NULL GROUP BY id_atracacao HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'cargo_moves' AS table_name, (SELECT COUNT(*) FROM cargo_moves) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_moves)) AS distinct_rows,
    (SELECT COUNT(*) FROM cargo_moves) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_moves)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_carga FROM (SELECT DISTINCT * FROM cargo_moves) WHERE id_carga IS NOT NULL GROUP BY id_carga HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'container_lines' AS table_name, (SELECT COUNT(*) FROM container_lines) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM container_lines)) AS distinct_rows,
    (SELECT COUNT(*) FROM container_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM container_lines)) AS repeated_rows, 0 AS keys_with_conflict
UNION ALL
SELECT 'cargo_waterways' AS table_name, (SELECT COUNT(*) FROM cargo_waterways) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_waterways)) AS distinct_rows,
    (SELECT COUNT(*) FROM cargo_waterways) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_waterways)) AS repeated_rows, 0 AS keys_with_conflict
UNION ALL
SELECT 'cargo_regions' AS table_name, (SELECT COUNT(*) FROM cargo_regions) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_regions)) AS distinct_rows,
    (SELECT COUNT(*) FROM cargo_regions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_regions)) AS repeated_rows, 0 AS keys_with_conflict
UNION ALL
SELECT 'cargo_rivers' AS table_name, (SELECT COUNT(*) FROM cargo_rivers) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_rivers)) AS distinct_rows,
    (SELECT COUNT(*) FROM cargo_rivers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cargo_rivers)) AS repeated_rows, 0 AS keys_with_conflict
UNION ALL
SELECT 'berth_occupancy' AS table_name, (SELECT COUNT(*) FROM berth_occupancy) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy)) AS distinct_rows,
    (SELECT COUNT(*) FROM berth_occupancy) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_berco, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao FROM (SELECT DISTINCT * FROM berth_occupancy) WHERE id_berco IS NOT NULL AND dia_taxa_ocupacao IS NOT NULL AND mes_taxa_ocupacao IS NOT NULL AND ano_taxa_ocupacao IS NOT NULL GROUP BY id_berco, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'berth_occupancy_cargo' AS table_name, (SELECT COUNT(*) FROM berth_occupancy_cargo) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy_cargo)) AS distinct_rows,
    (SELECT COUNT(*) FROM berth_occupancy_cargo) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy_cargo)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_berco, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao FROM (SELECT DISTINCT * FROM berth_occupancy_cargo) WHERE id_berco IS NOT NULL AND dia_taxa_ocupacao IS NOT NULL AND mes_taxa_ocupacao IS NOT NULL AND ano_taxa_ocupacao IS NOT NULL GROUP BY id_berco, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'berth_occupancy_operation' AS table_name, (SELECT COUNT(*) FROM berth_occupancy_operation) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy_operation)) AS distinct_rows,
    (SELECT COUNT(*) FROM berth_occupancy_operation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berth_occupancy_operation)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_berco, dstipo_operacao_atracacao_taxa_ocupacao, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao FROM (SELECT DISTINCT * FROM berth_occupancy_operation) WHERE id_berco IS NOT NULL AND dstipo_operacao_atracacao_taxa_ocupacao IS NOT NULL AND dia_taxa_ocupacao IS NOT NULL AND mes_taxa_ocupacao IS NOT NULL AND ano_taxa_ocupacao IS NOT NULL GROUP BY id_berco, dstipo_operacao_atracacao_taxa_ocupacao, dia_taxa_ocupacao, mes_taxa_ocupacao, ano_taxa_ocupacao HAVING COUNT(*) >= 2)) AS keys_with_conflict
UNION ALL
SELECT 'berthing_stoppages' AS table_name, (SELECT COUNT(*) FROM berthing_stoppages) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthing_stoppages)) AS distinct_rows,
    (SELECT COUNT(*) FROM berthing_stoppages) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM berthing_stoppages)) AS repeated_rows, (SELECT COUNT(*) FROM (SELECT id_tempos_descontos FROM (SELECT DISTINCT * FROM berthing_stoppages) WHERE id_tempos_descontos IS NOT NULL GROUP BY id_tempos_descontos HAVING COUNT(*) >= 2)) AS keys_with_conflict
