WITH states AS (
    SELECT *, 'I' AS operacao FROM contas
    UNION ALL BY NAME
    SELECT *, make_timestamp(epoch_us(data_alteracao)) AS valid_from
    FROM contas_alteracoes
    QUALIFY row_number() OVER (PARTITION BY num_conta, data_alteracao ORDER BY cod_alteracao DESC) = 1
), turns AS (
    SELECT * FROM states
    WINDOW account AS (PARTITION BY num_conta ORDER BY valid_from NULLS FIRST)
    QUALIFY operacao = 'D'
         OR lag(operacao, 1, 'D') OVER account = 'D'
         OR lag(cod_cliente) OVER account IS DISTINCT FROM cod_cliente
         OR lag(cod_agencia) OVER account IS DISTINCT FROM cod_agencia
         OR lag(tipo_conta) OVER account IS DISTINCT FROM tipo_conta)
SELECT num_conta, count(*) FILTER (operacao <> 'D') OVER in_order AS version_number,
       cod_cliente, cod_agencia, tipo_conta, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY num_conta ORDER BY valid_from NULLS FIRST)
QUALIFY operacao <> 'D'
