"""Mixes the sources of a corpus to target weights.

The mix is dealt out in blocks of equal length.  Sources win blocks by the
highest quotients of target and 1, 3, 5, ... (the Sainte-Lague method), so block
counts are whole numbers that add up to the mix.  A source is divided into
shards of some thousand blocks, each with a whole number of blocks in
proportion to its length, and a shard's blocks run through its documents in
seeded random order.  Only the document at the end of a run is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

WEIGHTS = (5, 2, 1)
#: Words in a block.
BLOCK = 64
#: A shard has about this many words, or this many documents if they are short.
SHARD_WORDS, SHARD_DOCS = 65_536, 8192
#: A table of up to this many sources is sent to every executor.
FEW_SOURCES = 10_000


def count_words(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  They
    share ``share`` times all sizes by weight, none gets more than ``limit``
    times its size, and what that leaves over is shared again.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # In order of size for weight, those at their limit come first.  The level that the others share is
    # the greatest that any number of limited sources in front would leave.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limited = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * limit
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sizes.withColumn("_level", (F.sum("source_size").over(everything) * share - limited) / others)
    target = F.least(F.col("source_size") * limit, F.max("_level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target.cast("double")).drop("_level")


def allot_blocks(targets: DataFrame, block: int) -> DataFrame:
    """Add ``blocks``, each source's share of the mix by highest quotients.

    Rounding with a divisor a little too large gives blocks that are certain to
    be won; the quotients of the few after them are ranked for the rest.
    """
    every = Window.partitionBy()
    seats, parties = F.round(F.sum("target").over(every) / block), F.count("*").over(every)
    portion = F.coalesce(F.try_divide("target", F.sum("target").over(every)), F.lit(0.0))
    sure = F.floor(portion * F.greatest(seats - parties / 2, F.lit(0)) + 0.5).cast("long")
    most = F.floor(portion * (seats + parties / 2) + 0.5).cast("long") + 1
    tried = targets.select("*", seats.alias("_seats"), sure.alias("_sure"), most.alias("_most"))
    tried = tried.withColumn("_open", F.col("_seats") - F.sum("_sure").over(every))
    tried = tried.withColumn("_next", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))))
    quotient = Window.orderBy(F.desc(F.col("target") / (2 * F.col("_next") - 1)), F.col("source").asc_nulls_last(), "_next")
    won = tried.withColumn("_won", (F.row_number().over(quotient) <= F.col("_open")).cast("long"))
    return (won.groupBy(*targets.columns, "_sure").agg(F.sum("_won").alias("_more"))
            .select(*targets.columns, (F.col("_sure") + F.col("_more")).alias("blocks")))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, limit: float = 2.0,
                seed: int = 0, block: int = BLOCK) -> DataFrame:
    """(doc, size, source_size, target, taken) for every row; ``doc`` holds the row's own columns.

    ``taken`` is how much of the document the mix takes, repeats counted, at
    most ``limit`` times its size.  A null ``source`` is a source like any other.
    Empty documents are never taken.  The same rows give the same mix.
    """
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map" not in kind and "variant" not in kind]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("source"),
                       size.cast("long").alias("size"), F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_order"),
                       F.xxhash64(*hashed).alias("_tie"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    sources = checkpointed(allot_blocks(source_targets(sizes, weights, share, limit), block))
    if sources.count() <= FEW_SOURCES:
        sources = F.broadcast(sources)
    rows = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    shards = F.greatest(F.ceil(F.col("_docs") / SHARD_DOCS), F.ceil(F.col("source_size") / SHARD_WORDS))
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64("_order", "_tie"), shards))
    shard = Window.partitionBy("source", "_shard")
    order = shard.orderBy("_order", "size", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_before": F.coalesce(F.sum("size").over(order), F.lit(0)), "_length": F.sum("size").over(shard)})
    blocks = F.round(F.col("blocks") * F.try_divide("_length", "source_size"))
    rows = rows.withColumn("_words", F.least(blocks * block, F.floor(F.col("_length") * limit)).cast("long"))
    rounds = F.floor(F.try_divide("_words", "_length"))
    rest = F.col("_words") - rounds * F.col("_length") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return rows.select("doc", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix in whole documents: each row as often as what is taken of it comes nearest to."""
    mixed = mix_sources(docs, count_words("text"))
    times = F.round(F.try_divide("taken", "size")).cast("int")
    return (mixed.select("doc", times.alias("_times")).where("_times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_time")).select("doc.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = source_scan(spark, tables_dir, "documents").select("doc_id", "source", count_words("text").alias("n_words"))
    return mix_sources(docs, F.col("n_words")).select("doc.doc_id", "size", "source_size", "target", "taken")
