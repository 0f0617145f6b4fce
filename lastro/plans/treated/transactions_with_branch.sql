SELECT cod_transacao, num_conta, amount AS valor_transacao, a.* EXCLUDE (num_conta)
FROM booked_rows LEFT JOIN accounts_with_branch AS a USING (num_conta)
