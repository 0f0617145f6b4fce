SELECT *, min(running_net) OVER (PARTITION BY num_conta ORDER BY line_number) AS lowest_net
FROM (
    SELECT cod_transacao, num_conta, instant AS data_transacao,
           row_number() OVER account AS line_number,
           amount AS valor_transacao,
           coalesce(sum(amount::DECIMAL(18, 2)) OVER account, 0)::DOUBLE AS running_net
    FROM booked_once
    WHERE num_conta IS NOT NULL AND instant IS NOT NULL
    WINDOW account AS (PARTITION BY num_conta ORDER BY instant, cod_transacao))
