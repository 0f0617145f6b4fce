SELECT cod_colaborador, cod_agencia FROM colaborador_agencia
