SELECT cod_transacao,
       CASE WHEN nome_transacao IN ('Pix enviado', 'Pix recebido') THEN 'Pix'
            WHEN nome_transacao IN ('TED enviada', 'TED recebida') THEN 'TED'
            ELSE nome_transacao END AS nome_transacao
FROM transacoes
