"""Reference data: the bank's code mappings and constants."""

from types import MappingProxyType

# The 27 federative units of Brazil, keyed by two-letter code.
STATE_NAMES = MappingProxyType(
    {
        "AC": "Acre",
        "AL": "Alagoas",
        "AM": "Amazonas",
        "AP": "Amapá",
        "BA": "Bahia",
        "CE": "Ceará",
        "DF": "Distrito Federal",
        "ES": "Espírito Santo",
        "GO": "Goiás",
        "MA": "Maranhão",
        "MG": "Minas Gerais",
        "MS": "Mato Grosso do Sul",
        "MT": "Mato Grosso",
        "PA": "Pará",
        "PB": "Paraíba",
        "PE": "Pernambuco",
        "PI": "Piauí",
        "PR": "Paraná",
        "RJ": "Rio de Janeiro",
        "RN": "Rio Grande do Norte",
        "RO": "Rondônia",
        "RR": "Roraima",
        "RS": "Rio Grande do Sul",
        "SC": "Santa Catarina",
        "SE": "Sergipe",
        "SP": "São Paulo",
        "TO": "Tocantins",
    }
)

# Individuals (PF) and legal entities (PJ). Used for both customers and accounts.
PARTY_TYPES = MappingProxyType({"PF": "Pessoa Física", "PJ": "Pessoa Jurídica"})

# Credit proposal statuses. Comparisons are case- and whitespace-sensitive.
APPROVED = "Aprovada"
REFUSED = "Recusada"
OPEN_STATUSES = ("Enviada", "Em análise")

# The account change log operation that closes an account. All other operations are upserts.
CLOSED = "D"

# Placeholder that clerks enter when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# Report labels for a missing value and for a rolled-up dimension.
NO_VALUE = "(none)"
ALL_VALUES = "(all)"
