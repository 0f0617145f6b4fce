"""Exact quantile ranking over a whole table, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from lastro.operators.timeline import Timeline, sum_aggregate


def with_quantile_bands(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile band column for each entry in `measures`, computed as `1 + floor(bands * B / N)`.

    N is the row count and B is the number of rows with a strictly smaller measure, so ties share a band.
    Measures must be non-null integers. Only the band boundaries are computed; rows are compared against them
    and never sorted. `df` is read several times, so checkpoint it if it is expensive to compute.
    """
    values = {name: measure.cast("decimal(38,0)") for name, measure in measures.items()}
    frequencies = (
        df.select(posexplode(array(*values.values())).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    cumulative = (
        Timeline.of(frequencies, ["measure"], ["value"], "value")
        .running(reached=sum_aggregate("count"))
        .frame()
    )
    row_count = df.count()
    boundary_exprs = [
        F.min(when(col("reached") * bands >= band * row_count, col("value")))
        for band in range(1, bands)
    ]
    boundaries = dict(
        cumulative.groupBy("measure").agg(array(*boundary_exprs)).collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (value > boundary).cast("long")
                    for boundary in boundaries.get(index, ())
                ),
                lit(1).cast("long"),
            )
            for index, (name, value) in enumerate(values.items())
        }
    )
