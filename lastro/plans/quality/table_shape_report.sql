SELECT table_name, count(*) AS row_count, max(len(cells)) AS column_count FROM raw_rows GROUP BY table_name
