SELECT table_name, column_name, raw_value,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
       CASE WHEN list_contains(codes, upper(trim(raw_value, ' '))) THEN upper(trim(raw_value, ' ')) END
           AS suggested_code
FROM (SELECT 'agencias' AS table_name, 'uf' AS column_name, uf AS raw_value,
             (SELECT list(code) FROM state_names) AS codes
      FROM agencias
      UNION ALL SELECT 'clientes', 'tipo_cliente', tipo_cliente, ['PF', 'PJ'] FROM clientes
      UNION ALL SELECT 'contas', 'tipo_conta', tipo_conta, ['PF', 'PJ'] FROM contas)
GROUP BY table_name, column_name, raw_value, codes
QUALIFY NOT list_contains(codes, raw_value)
