SELECT * FROM balance_ratios WHERE valor_vs_saldo >= 1
