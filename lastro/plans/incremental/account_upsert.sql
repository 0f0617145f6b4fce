SELECT num_conta, cod_cliente, cod_agencia,
       CASE tipo_conta WHEN 'PF' THEN 'Pessoa Física' WHEN 'PJ' THEN 'Pessoa Jurídica' ELSE tipo_conta END
           AS tipo_conta,
       data_abertura,
       CASE WHEN NOT isnan(saldo_disponivel) THEN saldo_disponivel END AS saldo_disponivel,
       cod_alteracao
FROM (
    SELECT * FROM contas ANTI JOIN contas_alteracoes USING (num_conta)
    UNION ALL BY NAME
    SELECT * FROM contas_alteracoes
    QUALIFY row_number() OVER (PARTITION BY num_conta ORDER BY data_alteracao DESC, cod_alteracao DESC) = 1
        AND operacao <> 'D')
