SELECT cod_cliente,
       primeiro_nome || ' ' || ultimo_nome AS nome_completo,
       email,
       CASE tipo_cliente WHEN 'PF' THEN 'Pessoa Física' WHEN 'PJ' THEN 'Pessoa Jurídica' ELSE tipo_cliente END
           AS tipo_cliente,
       wall_clock AS data_inclusao,
       cpfcnpj,
       born.day AS data_nascimento,
       endereco,
       cep,
       coalesce(state, after_slash, before_postcode, last_word) AS uf,
       round_even(floor((epoch_us(TIMESTAMP '2025-01-01 12:00:00') - epoch_us(wall_clock)) / 86400e6) / 30, 0)::BIGINT
           AS tempo_como_cliente_meses,
       floor((DATE '2025-01-01' - born.day) / 365)::BIGINT AS idade
FROM clientes
LEFT JOIN parsed_times AS joined ON joined.raw = data_inclusao
LEFT JOIN parsed_days AS born ON born.raw = data_nascimento
LEFT JOIN address_codes USING (endereco)
LEFT JOIN state_names ON code = coalesce(after_slash, before_postcode, last_word)
