-- Calls, cargo tonnes and occupied minutes per berth and month.
WITH b AS (SELECT id_berco, id_atracacao, TRY_CAST(ano AS INTEGER) AS year, CASE mes WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
      WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'set' THEN 9
      WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END AS month FROM berthings),
calls AS (SELECT id_berco, year, month, COUNT(DISTINCT id_atracacao) AS calls FROM b
          WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY id_berco, year, month),
bd AS (SELECT DISTINCT id_atracacao, id_berco, ano, mes FROM berthings),
t AS (SELECT bd.id_berco, TRY_CAST(bd.ano AS INTEGER) AS year, CASE bd.mes WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
      WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'set' THEN 9
      WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END AS month,
        (CASE WHEN isnan(TRY_CAST(replace(trim(c.vl_peso_carga_bruta), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(c.vl_peso_carga_bruta), ',', '.') AS DOUBLE) END) AS tonnes
      FROM (SELECT DISTINCT * FROM cargo_moves) c JOIN bd ON c.id_atracacao = bd.id_atracacao),
tons AS (SELECT id_berco, year, month, COALESCE(SUM(tonnes), 0) AS t FROM t
         WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY id_berco, year, month),
occ AS (SELECT id_berco, year(day)::INTEGER AS year, month(day)::INTEGER AS month, SUM(minutes) AS m
        FROM (SELECT id_berco, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) IS NOT NULL) d GROUP BY id_berco, year(day), month(day)),
s AS (SELECT id_berco, year, month, calls, 0.0 AS t, 0.0 AS m FROM calls
      UNION ALL SELECT id_berco, year, month, 0, t, 0.0 FROM tons
      UNION ALL SELECT id_berco, year, month, 0, 0.0, m FROM occ)
SELECT id_berco, year, month, SUM(calls)::BIGINT AS calls, SUM(t) AS gross_tonnes, SUM(m) AS occupied_minutes
FROM s GROUP BY id_berco, year, month
