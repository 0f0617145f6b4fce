-- All accounts, with NaN as null.
SELECT * REPLACE (CASE WHEN NOT isnan(saldo_disponivel) THEN saldo_disponivel END AS saldo_disponivel) FROM contas
