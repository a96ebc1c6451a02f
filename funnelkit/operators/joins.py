"""Equi-joins whose keys are often NULL.

A NULL key never matches, but Spark still hashes every NULL-key row to the
same shuffle partition.  When most rows of a fact table carry no key (no
contract number, no limit), that one partition holds most of the table.
These joins give never-matching rows a salt (a hash of the row, so retries
are deterministic) that is part of the join key, spreading them evenly, and
drop NULL-key rows from the lookup side, where they can match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spread(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
                     extra: Column | None = None, spread: int = 4096) -> DataFrame:
    """``left LEFT JOIN right ON left.a = right.b AND ... [AND extra]``.

    ``on`` lists ``(left column, right column)`` pairs; ``extra`` holds further
    match conditions (they decide the match but never drop a left row).
    """
    never = reduce(lambda a, b: a | b, [left[a].isNull() for a, _ in on])
    salt = F.when(never, F.lit(1) + F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.lit(spread)))
    ls = left.withColumn("_l_spread", salt.otherwise(F.lit(0)))
    rs = right.where(reduce(lambda a, b: a & b, [right[b].isNotNull() for _, b in on])) \
        .withColumn("_r_spread", F.lit(0))
    cond = reduce(lambda a, b: a & b, [ls[a] == rs[b] for a, b in on]) & (ls["_l_spread"] == rs["_r_spread"])
    if extra is not None:
        cond = cond & extra
    return ls.join(rs, cond, "left").drop("_l_spread", "_r_spread")
