-- Berthings filed under another month than their operation start.
WITH r AS (SELECT id_atracacao, TRY_CAST(ano AS INTEGER) AS fy, CASE mes WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
      WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8 WHEN 'set' THEN 9
      WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END AS fm, (CASE WHEN regexp_full_match(data_inicio_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END) AS st
           FROM (SELECT DISTINCT * FROM berthings))
SELECT id_atracacao, fy AS filed_year, fm AS filed_month, year(st)::INTEGER AS actual_year, month(st)::INTEGER AS actual_month,
  ((fy * 12 + fm) - (year(st) * 12 + month(st)))::INTEGER AS months_late
FROM r WHERE fy IS NOT NULL AND fm IS NOT NULL AND st IS NOT NULL AND (fy * 12 + fm) <> (year(st) * 12 + month(st))
