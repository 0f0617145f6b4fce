-- Every row of the seven treated tables as a list of its values, each as text with its column's name and type.
SELECT table_name, cells::STRUCT(name VARCHAR, kind VARCHAR, value VARCHAR)[] AS cells
FROM (
    SELECT 'agencias' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM branch_scorecard)
    UNION ALL SELECT 'clientes', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM customer_profile)
    UNION ALL SELECT 'colaborador_agencia', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM employee_branch_passthrough)
    UNION ALL SELECT 'colaboradores', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM employee_profile)
    UNION ALL SELECT 'contas', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM account_profile)
    UNION ALL SELECT 'propostas_credito', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM proposal_features)
    UNION ALL SELECT 'transacoes', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM transaction_features))
