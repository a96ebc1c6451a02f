"""Top-1-per-group selections.

All are ``row_number() == 1`` over a window; Spark plans them with
``WindowGroupLimit`` so each partition keeps one candidate per group before the
shuffle.  NULL ordering is always spelled out: the warehouse sorts NULL last
ascending and first descending, Spark does the opposite by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def least_first(*columns: str) -> Column:
    """Sorts rows by these columns one after the other, least value first and NULL last."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))]).asc()


def top_per_group(df: DataFrame, keys: Sequence, order: Sequence[Column], ties: Sequence[str] = ()) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Of rows that ``order`` leaves level, the one with the least values in the
    columns ``ties`` is kept (NULL last).  What is open even then is settled by
    all columns, so the pick is deterministic for a given input.
    """
    # Sorted rows carry these structs beside their own columns, so no column is in two, and a group's keys are in none.
    level = {c for c in keys if isinstance(c, str)}
    ties = [c for c in ties if c not in level]
    order = [*order, least_first(*ties)] if ties else list(order)
    # One struct of all columns sorts like the columns one by one, at a fraction of the generated code.
    rest = [c for c in df.columns if c not in level and c not in ties]
    w = Window.partitionBy(*_cols(keys)).orderBy(*order, F.struct(*(rest or df.columns[:1])).asc())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence, ts: str) -> DataFrame:
    """Newest row per key (NULL times first, as the warehouse sorts descending)."""
    return top_per_group(df, keys, [F.col(ts).desc_nulls_first()])
