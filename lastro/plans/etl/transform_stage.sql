SELECT table_name, column_name, column_position,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       CASE WHEN kind = 'DOUBLE' OR column_name IN (
                'idade', 'tempo_como_cliente_meses', 'num_contas', 'freq_transacoes', 'total_propostas_cliente')
            THEN coalesce(fsum(abs(TRY_CAST(value AS DOUBLE))), 0)
       END AS abs_total
FROM treated_cells
GROUP BY table_name, column_name, column_position, kind
