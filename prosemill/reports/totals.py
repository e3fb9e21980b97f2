"""Aggregation helpers for reports that return a fixed set of rows, even on empty input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate ``df`` in a single pass, emitting one row per spec of literals and aggregates."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
