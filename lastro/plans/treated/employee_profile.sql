SELECT cod_colaborador, primeiro_nome || ' ' || ultimo_nome AS nome_completo, email, cpf, data_nascimento, endereco, cep
FROM colaboradores
