-- Berthing fact: berthings ⟕ durations, typed milestones and rounded float durations.
SELECT b.id_atracacao, b.cdtup, b.id_berco, b.berco, b.porto_atracacao, b.apelido_instalacao_portuaria, b.complexo_portuario, b.tipo_da_autoridade_portuaria,
  (CASE WHEN regexp_full_match(b.data_atracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b.data_atracacao, '%d/%m/%Y %H:%M:%S') END) AS data_atracacao, (CASE WHEN regexp_full_match(b.data_chegada, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b.data_chegada, '%d/%m/%Y %H:%M:%S') END) AS data_chegada, (CASE WHEN regexp_full_match(b.data_desatracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b.data_desatracacao, '%d/%m/%Y %H:%M:%S') END) AS data_desatracacao, (CASE WHEN regexp_full_match(b.data_inicio_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b.data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END) AS data_inicio_operacao, (CASE WHEN regexp_full_match(b.data_termino_operacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b.data_termino_operacao, '%d/%m/%Y %H:%M:%S') END) AS data_termino_operacao,
  b.ano, b.mes, b.tipo_de_operacao, b.tipo_de_navegacao_da_atracacao, b.nacionalidade_do_armador, b.flag_mc_operacao_atracacao, b.terminal, b.municipio, b.uf, b.sguf, b.regiao_geografica, b.numero_da_capitania, b.numero_do_imo,
  round(TRY_CAST(replace(trim(t.tespera_atracacao), ',', '.') AS FLOAT), 3) AS tespera_atracacao, round(TRY_CAST(replace(trim(t.tespera_inicio_op), ',', '.') AS FLOAT), 3) AS tespera_inicio_op, round(TRY_CAST(replace(trim(t.toperacao), ',', '.') AS FLOAT), 3) AS toperacao, round(TRY_CAST(replace(trim(t.tespera_desatracacao), ',', '.') AS FLOAT), 3) AS tespera_desatracacao, round(TRY_CAST(replace(trim(t.tatracado), ',', '.') AS FLOAT), 3) AS tatracado, round(TRY_CAST(replace(trim(t.testadia), ',', '.') AS FLOAT), 3) AS testadia,
  b.ano AS ano_data_inicio_operacao, b.mes AS mes_data_inicio_operacao
FROM berthings b LEFT JOIN berthing_times t ON b.id_atracacao = t.id_atracacao
