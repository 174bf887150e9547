-- Present values that fail to parse, per table and typed column.
WITH v AS (
  SELECT 'berthings' AS table_name, 'data_chegada' AS column_name, data_chegada AS value, (CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS ok FROM berthings
  UNION ALL SELECT 'berthings' AS table_name, 'data_atracacao' AS column_name, data_atracacao AS value, (CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS ok FROM berthings
  UNION ALL SELECT 'berthings' AS table_name, 'data_inicio_operacao' AS column_name, data_inicio_operacao AS value, (CASE WHEN regexp_full_match(data_inicio_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS ok FROM berthings
  UNION ALL SELECT 'berthings' AS table_name, 'data_termino_operacao' AS column_name, data_termino_operacao AS value, (CASE WHEN regexp_full_match(data_termino_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_termino_operacao, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS ok FROM berthings
  UNION ALL SELECT 'berthings' AS table_name, 'data_desatracacao' AS column_name, data_desatracacao AS value, (CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS ok FROM berthings
  UNION ALL SELECT 'berthing_times', 'tespera_atracacao', tespera_atracacao, (CASE WHEN isnan(TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tespera_atracacao), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'berthing_times', 'tespera_inicio_op', tespera_inicio_op, (CASE WHEN isnan(TRY_CAST(replace(trim(tespera_inicio_op), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tespera_inicio_op), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'berthing_times', 'toperacao', toperacao, (CASE WHEN isnan(TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'berthing_times', 'tespera_desatracacao', tespera_desatracacao, (CASE WHEN isnan(TRY_CAST(replace(trim(tespera_desatracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tespera_desatracacao), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'berthing_times', 'tatracado', tatracado, (CASE WHEN isnan(TRY_CAST(replace(trim(tatracado), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tatracado), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'berthing_times', 'testadia', testadia, (CASE WHEN isnan(TRY_CAST(replace(trim(testadia), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(testadia), ',', '.') AS DOUBLE) END) IS NOT NULL FROM berthing_times
  UNION ALL SELECT 'cargo_moves', 'vl_peso_carga_bruta', vl_peso_carga_bruta, (CASE WHEN isnan(TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE) END) IS NOT NULL FROM cargo_moves
  UNION ALL SELECT 'container_lines', 'vl_peso_carga_conteinerizada', vl_peso_carga_conteinerizada, (CASE WHEN isnan(TRY_CAST(replace(trim(vl_peso_carga_conteinerizada), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(vl_peso_carga_conteinerizada), ',', '.') AS DOUBLE) END) IS NOT NULL FROM container_lines)
SELECT table_name, column_name, COUNT(value) AS non_null, COUNT(CASE WHEN value IS NOT NULL AND NOT ok THEN 1 END) AS failed,
  MIN(CASE WHEN value IS NOT NULL AND NOT ok THEN value END) AS example
FROM v GROUP BY table_name, column_name
