-- Occupied minutes per berth, month and operation type, with each type's share.
WITH p AS (SELECT id_berco, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
             dstipo_operacao_atracacao_taxa_ocupacao, SUM(minutes) AS minutes
           FROM (SELECT id_berco, dstipo_operacao_atracacao_taxa_ocupacao, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias_to_atracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias_to_atracacao), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy_operation)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias_to_atracacao), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias_to_atracacao), ',', '.') AS DOUBLE) END) IS NOT NULL) d
           GROUP BY id_berco, year(day), month(day), dstipo_operacao_atracacao_taxa_ocupacao)
SELECT *, CASE WHEN SUM(minutes) OVER (PARTITION BY id_berco, year, month) <> 0
          THEN minutes / SUM(minutes) OVER (PARTITION BY id_berco, year, month) END AS share
FROM p
