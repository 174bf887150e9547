-- A berth's day is cut wherever a stay begins or ends; a piece is occupied if some stay spans it.
WITH published AS (SELECT id_berco, day, SUM(minutes) AS minutes, SUM(minutes) / 1440.0 AS rate, SUM(minutes) > 1440 AS over_capacity
FROM (SELECT id_berco, day, (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) AS minutes FROM (
      SELECT *, CASE WHEN TRY_CAST(ano_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 9999
             AND TRY_CAST(mes_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(dia_taxa_ocupacao AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ano_taxa_ocupacao AS INTEGER), TRY_CAST(mes_taxa_ocupacao AS INTEGER),
                                 TRY_CAST(dia_taxa_ocupacao AS INTEGER)), '%Y-%m-%d')::DATE END AS day
      FROM (SELECT DISTINCT * FROM berth_occupancy)) WHERE day IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(tempo_em_minutos_dias), ',', '.') AS DOUBLE) END) IS NOT NULL) d GROUP BY id_berco, day),
s AS (SELECT DISTINCT id_berco, CASE WHEN regexp_full_match(data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END AS a,
             CASE WHEN regexp_full_match(data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END AS z
      FROM berthings WHERE id_berco IS NOT NULL),
d AS (SELECT id_berco, m::DATE AS day, greatest(a, m) AS a, least(z, m + INTERVAL 1 DAY) AS z
      FROM (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, z, INTERVAL 1 DAY)) AS m FROM s WHERE z > a)),
cuts AS (SELECT id_berco, day, a AS p FROM d UNION SELECT id_berco, day, z FROM d),
pieces AS (SELECT *, LEAD(p) OVER (PARTITION BY id_berco, day ORDER BY p) AS q FROM cuts),
computed AS (SELECT id_berco, day, SUM(epoch(q) - epoch(p)) / 60.0 AS minutes FROM pieces c
             WHERE EXISTS (SELECT 1 FROM d WHERE d.id_berco = c.id_berco AND d.day = c.day AND d.a <= c.p AND d.z >= c.q)
             GROUP BY id_berco, day HAVING SUM(epoch(q) - epoch(p)) > 0)
SELECT COALESCE(p.id_berco, c.id_berco) AS id_berco, COALESCE(p.day, c.day) AS day, p.minutes AS published_minutes,
       COALESCE(c.minutes, 0.0) AS computed_minutes, p.minutes - COALESCE(c.minutes, 0.0) AS difference
FROM published p FULL JOIN computed c ON c.id_berco = p.id_berco AND c.day = p.day
