"""Schemas of the bank's raw tables. The first column of each table is its key."""

from __future__ import annotations

from collections.abc import Collection, Mapping

COLUMN_TYPES: Mapping[str, Mapping[str, str]] = {
    "agencias": {
        "cod_agencia": "bigint",
        "nome": "string",
        "endereco": "string",
        "cidade": "string",
        "uf": "string",
        "data_abertura": "string",
        "tipo_agencia": "string",
    },
    "clientes": {
        "cod_cliente": "bigint",
        "primeiro_nome": "string",
        "ultimo_nome": "string",
        "email": "string",
        "tipo_cliente": "string",
        "data_inclusao": "string",
        "cpfcnpj": "string",
        "data_nascimento": "string",
        "endereco": "string",
        "cep": "string",
    },
    "colaborador_agencia": {"cod_colaborador": "bigint", "cod_agencia": "bigint"},
    "colaboradores": {
        "cod_colaborador": "bigint",
        "primeiro_nome": "string",
        "ultimo_nome": "string",
        "email": "string",
        "cpf": "string",
        "data_nascimento": "string",
        "endereco": "string",
        "cep": "string",
    },
    "contas": {
        "num_conta": "bigint",
        "cod_cliente": "bigint",
        "cod_agencia": "bigint",
        "tipo_conta": "string",
        "data_abertura": "string",
        "saldo_disponivel": "double",
    },
    "propostas_credito": {
        "cod_proposta": "bigint",
        "cod_cliente": "bigint",
        "cod_colaborador": "bigint",
        "data_proposta": "string",
        "valor_proposta": "double",
        "valor_entrada": "double",
        "quantidade_parcelas": "bigint",
        "taxa_juros_mensal": "double",
        "status_proposta": "string",
    },
    "transacoes": {
        "cod_transacao": "bigint",
        "num_conta": "bigint",
        "data_transacao": "string",
        "nome_transacao": "string",
        "valor_transacao": "double",
        "conta_destino": "bigint",
        "descricao": "string",
        "data_registro": "timestamp",
    },
    "contas_alteracoes": {
        "cod_alteracao": "bigint",
        "num_conta": "bigint",
        "data_alteracao": "timestamp",
        "operacao": "string",
        "cod_cliente": "bigint",
        "cod_agencia": "bigint",
        "tipo_conta": "string",
        "data_abertura": "string",
        "saldo_disponivel": "double",
    },
    "arquivos": {
        "cod_arquivo": "bigint",
        "cod_remessa": "bigint",
        "nome_arquivo": "string",
        "recebido_em": "timestamp",
        "conteudo": "binary",
    },
}

# Maps each of the seven tables that branches deliver to its source file name.
DELIVERED_FILES = {
    "agencias": "agencias.csv",
    "clientes": "clientes.xlsx",
    "colaborador_agencia": "colaborador_agencia.csv",
    "colaboradores": "colaboradores.csv",
    "contas": "contas.csv",
    "propostas_credito": "propostas_credito.csv",
    "transacoes": "transacoes.csv",
}
BANK_TABLES = tuple(DELIVERED_FILES)


class MissingInputError(ValueError):
    """Raised when a table or column required by a job is missing."""


def get_table_ddl(table: str) -> str:
    """Return a table's schema as a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())


def get_key_column(table: str) -> str:
    """Return the name of a table's key column."""
    return next(iter(COLUMN_TYPES[table]))


def get_delivered_columns(table: str) -> dict[str, str]:
    """Return the column types of a table's source file. Excludes `data_registro`, which the ledger adds later."""
    return {
        name: dtype
        for name, dtype in COLUMN_TYPES[table].items()
        if name != "data_registro"
    }


def require(
    available: Mapping[str, Collection[str]],
    *requirements: Mapping[str, Collection[str]],
) -> None:
    """Raise a single `MissingInputError` listing any required tables and columns missing from `available`."""
    missing = []
    for table, columns in (
        item for requirement in requirements for item in requirement.items()
    ):
        if table not in available:
            missing.append(f"table {table}")
        else:
            missing += [
                f"column {table}.{name}"
                for name in columns
                if name not in available[table]
            ]
    if missing:
        raise MissingInputError("Missing " + ", ".join(dict.fromkeys(missing)))
