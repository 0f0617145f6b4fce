-- The code that each of the three patterns finds in every address.
-- DuckDB's classes are ASCII, so Unicode spaces, digits and word characters are first replaced by ASCII ones.
SELECT endereco,
       nullif(regexp_extract(plain, '/\s*([A-Z]{2})\b', 1), '') AS after_slash,
       nullif(regexp_extract(plain, '\b([A-Z]{2})\s*\d{5}-?\d{3}\n?$', 1), '') AS before_postcode,
       nullif(regexp_extract(plain, '\b([A-Z]{2})\s*$', 1), '') AS last_word
FROM (
    SELECT endereco,
           endereco.regexp_replace('[\p{Z}\x{0B}\x{85}]', ' ', 'g')
                   .regexp_replace('\p{Nd}', '0', 'g')
                   .regexp_replace('[^\P{L}A-Z]|\p{Nl}|\p{No}', 'x', 'g') AS plain
    FROM (SELECT endereco FROM clientes UNION SELECT endereco FROM colaboradores))
