-- Each loan is paid off month by month.
WITH RECURSIVE paid AS (
    SELECT date_trunc('month', instant) AS origin, 0 AS number, quantidade_parcelas AS term, taxa_juros_mensal AS rate,
           valor_proposta * if(rate = 0, 1 / term, rate / (1 - pow(1 + rate, -term))) AS instalment,
           0::DOUBLE AS interest,
           valor_proposta AS debt
    FROM proposals_once
    WHERE approved AND instant IS NOT NULL AND isfinite(valor_proposta) AND valor_proposta > 0
        AND quantidade_parcelas BETWEEN 1 AND 1200 AND taxa_juros_mensal BETWEEN 0 AND 1
    UNION ALL
    SELECT origin, number + 1, term, rate, instalment, debt * rate, debt + (debt * rate - instalment)
    FROM paid
    WHERE number < term)
SELECT strftime(origin, '%Y-%m') AS origin_month,
       strftime(origin + to_months(number), '%Y-%m') AS due_month,
       count(*) AS loan_count,
       fsum(interest) AS interest_due,
       fsum(instalment - interest) AS principal_due,
       fsum(debt) AS outstanding
FROM paid
WHERE number > 0
GROUP BY ALL
