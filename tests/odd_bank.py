"""A small bank dataset sampled from edge-case values, so ties, nulls, duplicates and boundary values often coincide.

All names, email addresses, tax IDs and malformed values are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta, timezone

AMOUNTS = (
    None,
    math.nan,
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    -25.5,
    -25.5,
    -25.5,
    -25.5,
    100.0,
    -100.0,
    1234.56,
)
LARGE_AMOUNTS = (1_000_000.0, -1_000_000.0, 1_000_000.01, -7_000_000.0)
BALANCES = (None, math.nan, 0.0, -0.0, -50.0, 100.0, 100.0, 25.5, 9e6)
TYPES = (None, "PF", "PF", "PJ", "pf", "PJ ", "", "MEI", "Pessoa Física")
DATE_STRINGS = (
    None,
    "",
    "1/2/1990",
    "01/02/1990",
    "01/02/1990",
    "01/01/1900",
    "31/02/2000",
    "1990-02-01",
    "02/01/2025",
)
DATE_STRINGS += ("05/01/1985", " 05/01/1985", "29/02/1960", "1/1/85")
FIRST_NAMES = (
    None,
    "",
    "Ana",
    "ANA ",
    "Ána",
    "A\N{COMBINING ACUTE ACCENT}na",
    "Anna",
    "Hanna",
    "João",
)
LAST_NAMES = (None, "", "do Vale", "do  Vale", "Vale", "da Vala")
ADDRESSES = (
    None,
    "Rua A, 1 90000-000 Cidade / RS",
    "Rua A, Cidade SP 01310-916",
    "Rua A, Cidade - MG\n",
    'Rua "A", 10/AP 3,\r\nCidade / RS',
    "Rua A / PE, Cidade MG",
    "Rua A \\ / XX",
    "Rua A /\N{NO-BREAK SPACE}BA",
    "PARAÍBA",
    "NA",
    "   ",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "sem data",
    "17/08/2023 14:05",
    "2023-02-30 10:15:00",
    "2024-01-01 24:00:00",
    "2024",
)
STATUSES = (
    None,
    "Aprovada",
    "Aprovada",
    "Aprovada",
    "aprovada",
    "Aprovada ",
    "Recusada",
    "Enviada",
    "Em análise",
)

BASE_TIMESTAMPS = (
    datetime(2023, 11, 30, 23, 55),
    datetime(2024, 2, 29),
    datetime(2024, 7, 5, 12),
    datetime(2024, 12, 30, 23, 50),
    datetime(2025, 1, 1, 12),
)
STEP_SECONDS = (0, 0, 120, 240, 600, 1200, 1800, 86_400, -90 * 86_400)
DELAYS = (timedelta(0),) * 4 + (
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=40),
)


def make_edge_case_bank(seed=1):
    """Return rows by table, skewed so one account or customer has a third of the transactions, changes and proposals."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(BASE_TIMESTAMPS) + timedelta(
            seconds=choice(STEP_SECONDS), microseconds=choice((0, 0, 0, 1))
        )

    def random_timestamp_string(ts):
        if rng.random() < 0.1:
            return choice(INVALID_TIMESTAMPS)
        with_offsets = (
            f"{ts - timedelta(hours=3)}-03:00",
            f"{ts + timedelta(hours=5.5)}+05:30",
        )
        return choice(
            (
                f"{ts} UTC",
                f" {ts} ",
                f"{ts.isoformat()}Z",
                str(ts).removesuffix(" 00:00:00"),
                *with_offsets,
            )
        )

    def random_foreign_key(max_id):
        """Return an ID from 1 to `max_id`, skewed toward 1, or occasionally a null or orphan key."""
        return 1 if rng.random() < 1 / 3 else choice((None, 999, *range(1, max_id + 1)))

    def make_person():
        return {
            "primeiro_nome": choice(FIRST_NAMES),
            "ultimo_nome": choice(LAST_NAMES),
            "email": choice(
                (
                    None,
                    "não informado",
                    f"p{rng.randrange(20)}@x.test",
                    f" P{rng.randrange(20)}@X.TEST",
                )
            ),
            "data_nascimento": choice(DATE_STRINGS),
            "endereco": choice(ADDRESSES),
            "cep": choice((None, "01310916", "01310-916")),
        }

    def make_customer(customer_id):
        digit = rng.randrange(10)
        tax_id = choice(
            (
                None,
                "000.000.000-00",
                "123",
                f"123.456.789-0{digit}",
                f"1234567890{digit}",
                f"{digit:014d}",
            )
        )
        joined_at = random_timestamp_string(random_timestamp())
        return dict(
            make_person(),
            cod_cliente=customer_id,
            tipo_cliente=choice(TYPES),
            data_inclusao=joined_at,
            cpfcnpj=tax_id,
        )

    def make_branch(branch_id):
        return {
            "cod_agencia": branch_id,
            "nome": choice((None, "Centro")),
            "endereco": choice(ADDRESSES),
            "uf": choice((None, "SP", "SP", "RS", "sp", " RS", "XX")),
            "data_abertura": choice(DATE_STRINGS),
            "tipo_agencia": choice((None, "Física", "Digital")),
        }

    def make_account_state():
        return {
            "cod_cliente": random_foreign_key(40),
            "cod_agencia": random_foreign_key(7),
            "tipo_conta": choice(TYPES[:3]) if rng.random() < 0.7 else choice(TYPES),
            "data_abertura": choice(DATE_STRINGS),
            "saldo_disponivel": choice(BALANCES),
        }

    def make_transaction(transaction_id):
        event_time = random_timestamp()
        return {
            "cod_transacao": transaction_id,
            "num_conta": random_foreign_key(choice((5, 50))),
            "data_transacao": random_timestamp_string(event_time),
            "nome_transacao": choice(
                (
                    None,
                    "Pix enviado",
                    "Pix enviado",
                    "PIX ENVIADO",
                    "TED recebida",
                    "Tarifa",
                )
            ),
            "valor_transacao": choice(
                LARGE_AMOUNTS if rng.random() < 0.02 else AMOUNTS
            ),
            "conta_destino": random_foreign_key(60) if rng.random() < 0.3 else None,
            "descricao": choice((None, None, "", "NA", ' a, "b" \\', "um\ndois 🙂")),
            "data_registro": (event_time + choice(DELAYS)).replace(tzinfo=timezone.utc),
        }

    def make_proposal(proposal_id):
        return {
            "cod_proposta": proposal_id,
            "cod_cliente": random_foreign_key(40),
            "cod_colaborador": random_foreign_key(20),
            "data_proposta": random_timestamp_string(random_timestamp()),
            "valor_proposta": choice((None, math.nan, 0.0, 0.1, 0.2, 0.3, 5000.0)),
            "valor_entrada": choice((None, math.nan, 0.0, 100.0)),
            "quantidade_parcelas": choice((None, 0, 12, 48)),
            "taxa_juros_mensal": choice((None, math.nan, 0.0123, 0.02)),
            "status_proposta": choice(STATUSES),
        }

    def make_change_event(change_id):
        operation = choice("UUUUID")
        return {
            "cod_alteracao": change_id,
            "num_conta": random_foreign_key(30) or 998,
            "data_alteracao": random_timestamp().replace(tzinfo=timezone.utc),
            "operacao": operation,
            **({} if operation == "D" else make_account_state()),
        }

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    return {
        "agencias": [make_branch(i) for i in range(1, 10)],
        "clientes": [make_customer(i) for i in range(1, 91)],
        "colaboradores": [dict(make_person(), cod_colaborador=i) for i in range(1, 31)],
        "colaborador_agencia": [
            {
                "cod_colaborador": random_foreign_key(30),
                "cod_agencia": random_foreign_key(7),
            }
            for _ in range(70)
        ]
        + [{}],
        "contas": [dict(make_account_state(), num_conta=i) for i in range(1, 61)],
        "transacoes": add_duplicates([make_transaction(i) for i in range(700)]),
        "propostas_credito": add_duplicates([make_proposal(i) for i in range(250)]),
        "contas_alteracoes": add_duplicates([make_change_event(i) for i in range(200)]),
    }
