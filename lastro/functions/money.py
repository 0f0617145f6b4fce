"""Amounts in reais. NaN means missing, like null, in every function here.

Sums run over whole cents held in doubles. Those add without error up to 90 trillion reais, so a total does
not depend on how its rows were partitioned, and beyond that they lose last digits instead of overflowing.
Running sums that are subtracted from each other use decimals instead; see `exact`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from lastro.functions import ColumnOrName, as_column

# Amounts beyond this many reais, in either direction, count as anomalous.
CLIP_LIMIT = 1_000_000.0
# Stands in for a balance of exactly zero in the liquidity ratio.
ZERO_BALANCE_EPSILON = 0.000001
# In exact sums, this many reais stand for anything larger. A trillion such amounts still add up without overflow.
DECIMAL_LIMIT = 1e20


def null_if_nan(amount: ColumnOrName) -> Column:
    """The amount, or null if it is NaN."""
    return nanvl(amount, lit(None))


def exceeds_limit(amount: ColumnOrName, limit: float = CLIP_LIMIT) -> Column:
    """Whether the amount lies strictly outside ±`limit`; null if it is missing."""
    return F.abs(null_if_nan(amount)) > limit


def clip(amount: ColumnOrName, limit: float = CLIP_LIMIT) -> Column:
    """The amount capped to ±`limit`. A missing amount stays missing."""
    return null_if_nan(
        when(F.abs(amount) > limit, signum(amount) * limit).otherwise(as_column(amount))
    )


def inflow(amount: ColumnOrName) -> Column:
    """The amount if it is a credit, else 0."""
    return greatest(null_if_nan(amount), lit(0.0))


def outflow(amount: ColumnOrName) -> Column:
    """The absolute amount if it is a debit, else 0."""
    return F.abs(least(null_if_nan(amount), lit(0.0)))


def to_cents(amount: ColumnOrName) -> Column:
    """The amount in cents, free of binary residue. True fractions of a cent are kept."""
    amount = as_column(amount)
    scaled = amount * 100
    whole = rint(scaled)
    return null_if_nan(when(whole / 100 == amount, whole).otherwise(scaled))


def cents_to_reais(amount_in_cents: ColumnOrName) -> Column:
    """Cents back in reais; 0 if missing."""
    return coalesce(as_column(amount_in_cents) / 100, lit(0.0))


def to_decimal(amount: ColumnOrName) -> Column:
    """The amount as a decimal, so that adding it to a sum and taking it out again leaves no trace.

    An amount beyond ±`EXACT_LIMIT`, infinite or not, becomes that limit.
    """
    return clip(amount, DECIMAL_LIMIT).cast("decimal(27, 6)")


def decimal_to_double(amount: ColumnOrName) -> Column:
    """A sum of `exact` amounts as a double: 0 if missing, and infinite from half of `EXACT_LIMIT` on."""
    value = zeroifnull(as_column(amount).cast("double"))
    return when(F.abs(value) < DECIMAL_LIMIT / 2, value).otherwise(value * math.inf)


def total(amount: ColumnOrName) -> Column:
    """Aggregate: the exact sum of the amounts, 0 if all are missing."""
    return cents_to_reais(F.sum(to_cents(amount)))


def mean(amount: ColumnOrName) -> Column:
    """Aggregate: the mean of the amounts, null if all are missing."""
    # Unlike `avg`, this shares its sum with a total of the same amounts beside it.
    return try_divide(F.sum(to_cents(amount)), count(to_cents(amount))) / 100


def balance_ratio(amount: ColumnOrName, balance: ColumnOrName) -> Column:
    """The liquidity-risk ratio: absolute amount over balance. It is negative for an overdrawn account."""
    balance = as_column(balance)
    return null_if_nan(
        F.abs(amount) / when(balance == 0, ZERO_BALANCE_EPSILON).otherwise(balance)
    )
