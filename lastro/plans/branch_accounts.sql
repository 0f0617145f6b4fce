-- The accounts whose branch exists.
SELECT * FROM account_rows WHERE cod_agencia IN (SELECT cod_agencia FROM agencias)
