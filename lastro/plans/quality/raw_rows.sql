-- Every row of the seven raw tables as a list of its values, each as text with its column's name and type.
SELECT table_name, cells::STRUCT(name VARCHAR, kind VARCHAR, value VARCHAR)[] AS cells
FROM (
    SELECT 'agencias' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM agencias)
    UNION ALL SELECT 'clientes', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM clientes)
    UNION ALL SELECT 'colaborador_agencia', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM colaborador_agencia)
    UNION ALL SELECT 'colaboradores', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM colaboradores)
    UNION ALL SELECT 'contas', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM contas)
    UNION ALL SELECT 'propostas_credito', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM propostas_credito)
    UNION ALL SELECT 'transacoes', [*COLUMNS(*)]
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM transacoes))
