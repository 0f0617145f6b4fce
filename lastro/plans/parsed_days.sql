-- Every readable day text as a date.
SELECT raw, try_strptime(raw, '%d/%m/%Y')::DATE AS day
FROM (SELECT data_nascimento AS raw FROM clientes
      UNION SELECT data_nascimento FROM colaboradores
      UNION SELECT data_abertura FROM agencias
      UNION SELECT data_abertura FROM contas)
WHERE regexp_full_match(raw, '\d\d?/\d\d?/\d{4}')
