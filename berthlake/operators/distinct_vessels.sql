-- Exact distinct vessels and calls per port and year.
SELECT porto_atracacao, TRY_CAST(ano AS INTEGER) AS year, COUNT(DISTINCT trim(numero_do_imo)) AS vessels,
  COUNT(DISTINCT id_atracacao) AS calls
FROM berthings WHERE TRY_CAST(ano AS INTEGER) IS NOT NULL GROUP BY porto_atracacao, TRY_CAST(ano AS INTEGER)
