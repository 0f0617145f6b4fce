SELECT table_name, column_name,
       count(*) FILTER (raw IS NULL) AS null_count,
       count(*) FILTER (raw IS NOT NULL AND instant IS NULL) AS unreadable_count,
       count(instant) AS readable_count,
       count(*) FILTER (instant > TIMESTAMP '2025-01-01 12:00:00') AS future_count,
       min(instant) AS earliest,
       max(instant) AS latest
FROM (
    SELECT table_name, column_name, raw, instant
    FROM (SELECT 'clientes' AS table_name, 'data_inclusao' AS column_name, data_inclusao AS raw FROM clientes
          UNION ALL SELECT 'transacoes', 'data_transacao', data_transacao FROM transacoes
          UNION ALL SELECT 'propostas_credito', 'data_proposta', data_proposta FROM propostas_credito)
    LEFT JOIN parsed_times USING (raw)
    UNION ALL
    SELECT table_name, column_name, raw, day::TIMESTAMP
    FROM (SELECT 'clientes' AS table_name, 'data_nascimento' AS column_name, data_nascimento AS raw FROM clientes
          UNION ALL SELECT 'colaboradores', 'data_nascimento', data_nascimento FROM colaboradores
          UNION ALL SELECT 'agencias', 'data_abertura', data_abertura FROM agencias
          UNION ALL SELECT 'contas', 'data_abertura', data_abertura FROM contas)
    LEFT JOIN parsed_days USING (raw))
GROUP BY ALL
