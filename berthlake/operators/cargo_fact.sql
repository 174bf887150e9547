-- Cargo fact: cargo ⟕ berthings ⟕ container lines, net weight from the
-- line total over the joined rows (aggregate and join back).
WITH j2 AS (
  SELECT c.*, b.ano, b.mes, b.porto_atracacao, b.sguf
  FROM cargo_moves c
  LEFT JOIN (SELECT id_atracacao AS b_id, ano, mes, porto_atracacao, sguf FROM berthings) b
    ON c.id_atracacao = b.b_id
), j3 AS (
  SELECT j2.*, l.vl_peso_carga_conteinerizada, l.cd_mercadoria_conteinerizada
  FROM j2 LEFT JOIN (SELECT id_carga AS l_id, vl_peso_carga_conteinerizada, cd_mercadoria_conteinerizada
                     FROM container_lines) l
    ON j2.id_carga = l.l_id
), tot AS (
  SELECT id_carga AS t_id,
         SUM(TRY_CAST(replace(trim(vl_peso_carga_conteinerizada), ',', '.') AS DOUBLE)) AS total
  FROM j3 WHERE id_carga IS NOT NULL GROUP BY id_carga
)
SELECT id_carga, id_atracacao, origem, destino,
  CASE WHEN carga_geral_acondicionamento = 'Conteinerizada' THEN cd_mercadoria_conteinerizada
       ELSE cd_mercadoria END AS cd_mercadoria,
  tipo_operacao_da_carga, carga_geral_acondicionamento, conteiner_estado, tipo_navegacao,
  flag_autorizacao, flag_cabotagem, flag_cabotagem_movimentacao, flag_conteiner_tamanho,
  flag_longo_curso, flag_mc_operacao_carga, flag_offshore, flag_transporte_via_interior,
  percurso_transporte_em_vias_interiores, percurso_transporte_interiores, st_natureza_carga,
  stsh2, stsh4, natureza_da_carga, sentido, teu, qt_carga,
  TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE) AS vl_peso_carga_bruta,
  ano, mes, porto_atracacao, sguf,
  CASE WHEN carga_geral_acondicionamento = 'Conteinerizada' THEN tot.total
       ELSE TRY_CAST(replace(trim(vl_peso_carga_bruta), ',', '.') AS DOUBLE) END AS peso_liquido_da_carga,
  ano AS ano_data_inicio_operacao, mes AS mes_data_inicio_operacao
FROM j3 LEFT JOIN tot ON j3.id_carga = tot.t_id
