-- Share of each berth-month's occupied minutes spent with cargo.
WITH o AS (SELECT id_berco, year(day)::INTEGER AS year, month(day)::INTEGER AS month, minutes AS occ, 0.0 AS cargo
           FROM (SELECT id_berco, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) IS NOT NULL) a
           UNION ALL
           SELECT id_berco, year(day)::INTEGER, month(day)::INTEGER, 0.0, minutes
           FROM (SELECT id_berco, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias_flag_carga), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias_flag_carga), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy_cargo)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias_flag_carga), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias_flag_carga), ',', '.') AS DOUBLE) END) IS NOT NULL) b)
SELECT id_berco, year, month, SUM(occ) AS occupied_minutes, SUM(cargo) AS cargo_minutes,
  CASE WHEN SUM(occ) <> 0 THEN SUM(cargo) / SUM(occ) END AS cargo_share
FROM o GROUP BY id_berco, year, month
