-- Stoppages, valid ones and their hours per normalised reason and year.
WITH s AS (SELECT lower(regexp_replace(descricao_tempo_desconto, '^\s+|\s+$', '', 'g')) AS reason,
             (CASE WHEN regexp_full_match(dtinicio, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dtinicio, '%d/%m/%Y %H:%M:%S') END) AS st, (CASE WHEN regexp_full_match(dttermino, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(dttermino, '%d/%m/%Y %H:%M:%S') END) AS en FROM (SELECT DISTINCT * FROM berthing_stoppages))
SELECT reason, year(st)::INTEGER AS year, COUNT(*) AS stoppages,
  COUNT(CASE WHEN en >= st THEN 1 END) AS valid,
  COALESCE(SUM(CASE WHEN en >= st THEN epoch(en) - epoch(st) END) / 3600.0, 0) AS hours
FROM s WHERE st IS NOT NULL GROUP BY reason, year(st)
