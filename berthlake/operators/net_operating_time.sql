-- Operating, stoppage (union of intervals inside the window) and net hours per berthing.
WITH b AS (SELECT id_atracacao, MIN(s) AS ws, MAX(e) AS we FROM (
             SELECT id_atracacao, (CASE WHEN regexp_full_match(data_inicio_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END) AS s, (CASE WHEN regexp_full_match(data_termino_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_termino_operacao, '%d/%m/%Y %H:%M:%S') END) AS e FROM berthings)
           WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s GROUP BY id_atracacao),
st AS (SELECT DISTINCT id_atracacao, a, z FROM (
         SELECT id_atracacao, (CASE WHEN regexp_full_match(dtinicio, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dtinicio, '%d/%m/%Y %H:%M:%S') END) AS a, (CASE WHEN regexp_full_match(dttermino, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dttermino, '%d/%m/%Y %H:%M:%S') END) AS z FROM (SELECT DISTINCT * FROM berthing_stoppages))
       WHERE a IS NOT NULL AND z IS NOT NULL AND z >= a),
c AS (SELECT st.id_atracacao, GREATEST(a, ws) AS a, LEAST(z, we) AS z FROM st JOIN b ON st.id_atracacao = b.id_atracacao),
c2 AS (SELECT * FROM c WHERE z > a),
m AS (SELECT *, MAX(z) OVER (PARTITION BY id_atracacao ORDER BY a, z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM c2),
i AS (SELECT *, SUM(CASE WHEN pe IS NULL OR a > pe THEN 1 ELSE 0 END)
          OVER (PARTITION BY id_atracacao ORDER BY a, z ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl FROM m),
u AS (SELECT id_atracacao, SUM(len) AS sh FROM (
        SELECT id_atracacao, (epoch(MAX(z)) - epoch(MIN(a))) / 3600.0 AS len FROM i GROUP BY id_atracacao, isl)
      GROUP BY id_atracacao),
r AS (SELECT id_atracacao, MIN((CASE WHEN (CASE WHEN isnan(TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE) END) >= 0 THEN (CASE WHEN isnan(TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(toperacao), ',', '.') AS DOUBLE) END) END)) AS reported_operation FROM berthing_times GROUP BY id_atracacao)
SELECT b.id_atracacao, (epoch(we) - epoch(ws)) / 3600.0 AS operation_hours, COALESCE(u.sh, 0) AS stoppage_hours,
  (epoch(we) - epoch(ws)) / 3600.0 - COALESCE(u.sh, 0) AS net_hours, r.reported_operation
FROM b LEFT JOIN u ON b.id_atracacao = u.id_atracacao LEFT JOIN r ON b.id_atracacao = r.id_atracacao
