-- Monthly occupancy per berth over calendar days, each day capped at 1440 minutes.
WITH d AS (SELECT id_berco, day, LEAST(SUM(minutes), 1440.0) AS m
           FROM (SELECT id_berco, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) IS NOT NULL) x GROUP BY id_berco, day)
SELECT id_berco, year(day)::INTEGER AS year, month(day)::INTEGER AS month, COUNT(*)::INTEGER AS days_reported,
  SUM(m) AS minutes, SUM(m) / (1440.0 * MAX(day(last_day(day)))) AS rate
FROM d GROUP BY id_berco, year(day), month(day)
