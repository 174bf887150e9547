-- Missing, unparseable or out-of-order berthing milestones.
WITH r AS (SELECT DISTINCT id_atracacao, data_chegada, data_atracacao, data_inicio_operacao, data_termino_operacao, data_desatracacao FROM berthings),
p AS (SELECT *, (CASE WHEN regexp_full_match(data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END) AS p1, (CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END) AS p2, (CASE WHEN regexp_full_match(data_inicio_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END) AS p3,
        (CASE WHEN regexp_full_match(data_termino_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_termino_operacao, '%d/%m/%Y %H:%M:%S') END) AS p4, (CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END) AS p5 FROM r),
x AS (
  SELECT id_atracacao, 'missing:data_chegada' AS problem FROM p WHERE data_chegada IS NULL UNION ALL SELECT id_atracacao, 'unparsed:data_chegada' FROM p WHERE data_chegada IS NOT NULL AND p1 IS NULL UNION ALL SELECT id_atracacao, 'missing:data_atracacao' AS problem FROM p WHERE data_atracacao IS NULL UNION ALL SELECT id_atracacao, 'unparsed:data_atracacao' FROM p WHERE data_atracacao IS NOT NULL AND p2 IS NULL UNION ALL SELECT id_atracacao, 'missing:data_inicio_operacao' AS problem FROM p WHERE data_inicio_operacao IS NULL UNION ALL SELECT id_atracacao, 'unparsed:data_inicio_operacao' FROM p WHERE data_inicio_operacao IS NOT NULL AND p3 IS NULL UNION ALL SELECT id_atracacao, 'missing:data_termino_operacao' AS problem FROM p WHERE data_termino_operacao IS NULL UNION ALL SELECT id_atracacao, 'unparsed:data_termino_operacao' FROM p WHERE data_termino_operacao IS NOT NULL AND p4 IS NULL UNION ALL SELECT id_atracacao, 'missing:data_desatracacao' AS problem FROM p WHERE data_desatracacao IS NULL UNION ALL SELECT id_atracacao, 'unparsed:data_desatracacao' FROM p WHERE data_desatracacao IS NOT NULL AND p5 IS NULL
  UNION ALL SELECT id_atracacao, 'order:data_chegada>data_atracacao' FROM p WHERE p1 > p2
  UNION ALL SELECT id_atracacao, 'order:data_atracacao>data_inicio_operacao' FROM p WHERE p2 > p3
  UNION ALL SELECT id_atracacao, 'order:data_inicio_operacao>data_termino_operacao' FROM p WHERE p3 > p4
  UNION ALL SELECT id_atracacao, 'order:data_termino_operacao>data_desatracacao' FROM p WHERE p4 > p5)
SELECT DISTINCT id_atracacao, problem FROM x
