-- Every account is looked at on every day.
SELECT num_conta, mes_ano, cod_agencia, open_days, closing_balance, mean_balance, overdrawn_days,
       count(cod_transacao) AS transaction_count,
       coalesce(fsum(amount), 0) AS net_amount
FROM (
    SELECT num_conta,
           strftime(today, '%Y-%m') AS mes_ano,
           last(branch ORDER BY today) AS cod_agencia,
           count(*) AS open_days,
           last(balance ORDER BY today) AS closing_balance,
           favg(balance) AS mean_balance,
           count(*) FILTER (balance < 0) AS overdrawn_days
    FROM (
        SELECT days.num_conta, today,
               if(cod_alteracao IS NULL, listed.cod_agencia, changed.cod_agencia) AS branch,
               nullif(if(cod_alteracao IS NULL, listed.saldo_disponivel, changed.saldo_disponivel), 'NaN') AS balance
        FROM (SELECT num_conta, unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS today
              FROM (SELECT num_conta FROM contas UNION SELECT num_conta FROM contas_alteracoes)) AS days
        LEFT JOIN contas AS listed ON listed.num_conta = days.num_conta
        LEFT JOIN parsed_days AS opened ON opened.raw = listed.data_abertura
        LEFT JOIN contas_alteracoes AS changed
            ON changed.num_conta = days.num_conta AND epoch_us(data_alteracao) < epoch_us(today + INTERVAL 1 DAY)
        QUALIFY row_number() OVER (PARTITION BY days.num_conta, today
                                   ORDER BY data_alteracao DESC, cod_alteracao DESC) = 1
            AND coalesce(operacao <> 'D', listed.num_conta IS NOT NULL AND coalesce(opened.day <= today, true)))
    GROUP BY ALL)
LEFT JOIN booked_once USING (num_conta, mes_ano)
GROUP BY ALL
