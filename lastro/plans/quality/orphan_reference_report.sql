SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'transacoes' AS table_name, 'num_conta' AS column_name, num_conta AS missing_id
    FROM transacoes ANTI JOIN contas USING (num_conta)
    UNION ALL SELECT 'transacoes', 'conta_destino', conta_destino
    FROM transacoes ANTI JOIN contas ON contas.num_conta = conta_destino
    UNION ALL SELECT 'contas', 'cod_agencia', cod_agencia FROM contas ANTI JOIN agencias USING (cod_agencia)
    UNION ALL SELECT 'contas', 'cod_cliente', cod_cliente FROM contas ANTI JOIN clientes USING (cod_cliente)
    UNION ALL SELECT 'propostas_credito', 'cod_cliente', cod_cliente
    FROM propostas_credito ANTI JOIN clientes USING (cod_cliente)
    UNION ALL SELECT 'propostas_credito', 'cod_colaborador', cod_colaborador
    FROM propostas_credito ANTI JOIN colaboradores USING (cod_colaborador)
    UNION ALL SELECT 'colaborador_agencia', 'cod_agencia', cod_agencia
    FROM colaborador_agencia ANTI JOIN agencias USING (cod_agencia)
    UNION ALL SELECT 'colaborador_agencia', 'cod_colaborador', cod_colaborador
    FROM colaborador_agencia ANTI JOIN colaboradores USING (cod_colaborador))
WHERE missing_id IS NOT NULL
GROUP BY ALL
