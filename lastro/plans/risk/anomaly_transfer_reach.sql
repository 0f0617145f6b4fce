WITH RECURSIVE steps AS (
    SELECT DISTINCT t.num_conta, conta_destino
    FROM booked_rows AS t JOIN contas ON contas.num_conta = conta_destino
    WHERE amount < 0
), walks AS (
    SELECT num_conta, 0::BIGINT AS hop_count, num_conta AS origin_account
    FROM booked_rows SEMI JOIN contas USING (num_conta)
    WHERE amount <> clipped
    UNION
    SELECT conta_destino, hop_count + 1, origin_account FROM walks JOIN steps USING (num_conta) WHERE hop_count < 6)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY num_conta ORDER BY hop_count, origin_account) = 1
