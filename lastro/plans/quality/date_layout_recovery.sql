SELECT DISTINCT table_name, column_name, record_id, raw AS raw_value,
       (CASE WHEN by_first IS NOT NULL THEN 1 WHEN by_second IS NOT NULL THEN 2 END)::BIGINT AS layout_number,
       coalesce(by_first, by_second) AS recovered_at
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(raw, ' *\d\d/\d\d/\d{4} \d\d:\d\d *')
                THEN try_strptime(trim(raw, ' '), '%d/%m/%Y %H:%M') END AS by_first,
           CASE WHEN regexp_full_match(raw, ' *\d{4}-\d\d?-\d\d? *')
                THEN try_strptime(trim(raw, ' '), '%Y-%m-%d') END AS by_second
    FROM (
        SELECT *
        FROM (SELECT 'clientes', 'data_inclusao', cod_cliente, data_inclusao FROM clientes
              UNION ALL SELECT 'transacoes', 'data_transacao', cod_transacao, data_transacao FROM transacoes
              UNION ALL SELECT 'propostas_credito', 'data_proposta', cod_proposta, data_proposta FROM propostas_credito
        ) AS cells (table_name, column_name, record_id, raw)
        WHERE raw IN (SELECT raw FROM parsed_times WHERE instant IS NULL)
        UNION ALL
        SELECT *
        FROM (SELECT 'clientes', 'data_nascimento', cod_cliente, data_nascimento FROM clientes
              UNION ALL SELECT 'colaboradores', 'data_nascimento', cod_colaborador, data_nascimento FROM colaboradores
              UNION ALL SELECT 'agencias', 'data_abertura', cod_agencia, data_abertura FROM agencias
              UNION ALL SELECT 'contas', 'data_abertura', num_conta, data_abertura FROM contas
        ) AS cells (table_name, column_name, record_id, raw)
        WHERE raw IS NOT NULL AND raw NOT IN (SELECT raw FROM parsed_days WHERE day IS NOT NULL)))
