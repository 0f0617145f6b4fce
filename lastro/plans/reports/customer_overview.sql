SELECT cod_cliente, primeiro_nome || ' ' || ultimo_nome AS nome_completo, held.*, moved.*, asked.*,
       CASE WHEN total_balance > 0 THEN approved_amount / total_balance END AS credit_to_balance
FROM clientes AS c,
LATERAL (SELECT count(*) AS account_count, coalesce(sum(saldo_disponivel::DECIMAL(18, 2)), 0)::DOUBLE AS total_balance
         FROM account_rows WHERE cod_cliente = c.cod_cliente) AS held,
LATERAL (SELECT count(*) AS transaction_count, coalesce(fsum(amount), 0) AS net_amount,
                max(instant) AS last_transaction_at
         FROM booked_once JOIN contas USING (num_conta) WHERE cod_cliente = c.cod_cliente) AS moved,
LATERAL (SELECT count(*) AS proposal_count, count(*) FILTER (approved) AS approved_count,
                coalesce(fsum(valor_proposta) FILTER (approved), 0) AS approved_amount
         FROM proposals_once WHERE cod_cliente = c.cod_cliente) AS asked
