"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits; bit b is set if more than half of the document's
shingle hashes have it set.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and groups are the connected components.

Candidates come from the generalised pigeonhole principle.  The bits are split
into m partitions, correlated bits together, and partition i gets a threshold
t(i) of its own with sum(t) = max_bits - m + 1: two fingerprints within
``max_bits`` bits are then within t(i) bits in some partition.  Bit counts over
all fingerprints give the number of candidates to expect, and dynamic
programming picks m and the thresholds that cost least.  A threshold turns into
masks that leave out t(i) of the partition's bits, so a probe is an equality of
masked fingerprints.  Buckets that grow too large are divided by masking further
bits, by the same principle, until each fits a task.  Members are verified by
their full distance, and a bucket hands on only the links that hold its groups
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelkit.llm.pieces import drop_kept
from funnelkit.llm.text import runs, starts_of, utf8
from funnelkit.operators.graph import connected_components
from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

SEED = 42
#: Largest bucket that one task compares; larger ones are divided.
BUCKET = 1024
ALL_BITS = (1 << 64) - 1


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        n = max(len(words) - shingle + 1, min(len(words), 1))
        if n > 1:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            first = np.concatenate(([0], ends[:n - 1])).tolist()
            hashes += [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, (ends[shingle - 1:] - 1).tolist())]
        elif n:
            hashes.append(xxh64_intdigest(joined, SEED))
        counts.append(n)
    n, out = np.array(counts), np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, starts_of(n)[n > 0], axis=0, dtype=np.int64)
        out[n > 0] = np.packbits(sums * 2 > n[n > 0, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def simhash(text: Column | str, shingle: int) -> Column:
    """The 64-bit fingerprint of each text as a long; 0 for a null text or one without words.

    A-Z count as lower case.  Shingles are ``shingle`` words joined by a space,
    repeats included; a shorter text is one shingle.
    """
    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        drop_kept()
        parts = [_fingerprints(run, shingle) for run in runs(utf8(column))]
        return pa.array(np.concatenate(parts or [np.empty(0, np.uint64)]).view(np.int64))
    return fingerprints(text)


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, and the number of fingerprints in the last place."""
    together, n = np.zeros((64, 64)), 0
    for batch in batches:
        for part in np.array_split(batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8), len(batch) // 65536 + 1):
            bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097)), pa.array([*together.ravel(), n], pa.float64())], ["pair", "n"])


def group_bits(together: np.ndarray, n: float, m: int) -> list[list[int]]:
    """Split the bits into m partitions, each grown from a free bit by the bits most correlated with it."""
    p = np.diag(together) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlated = np.abs(together / n - np.outer(p, p)) / np.outer(spread, spread)
    free, parts = list(range(64)), []
    for k in range(m, 0, -1):
        part = [free.pop(0)]
        while len(part) < -(-(len(free) + len(part)) // k):
            part.append(free.pop(int(np.argmax([correlated[b, part].mean() for b in free]))))
        parts.append(part)
    return parts


def allocate(parts: list[list[int]], agree: np.ndarray, n: float, max_bits: int) -> tuple[float, list[int]]:
    """Thresholds of the partitions and their cost: rows to shuffle plus candidates to expect.

    ``agree`` is the chance that two fingerprints agree in each bit.  A partition
    with threshold -1 is not probed.
    """
    budget = max_bits - len(parts) + 1
    best = {0: (0.0, [])}  # thresholds used so far, counted from -1 -> cost
    for part in parts:
        within = np.zeros(max_bits + 1)
        within[0] = 1
        for a in agree[part]:  # distribution of the distance inside the partition
            within = within * a + np.concatenate(([0], within[:-1])) * (1 - a)
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1):
                more = cost if t < 0 else cost + 50 * n * comb(len(part), t) + n * n / 2 * within[:t + 1].sum() * comb(len(part), t)
                if used + t + 1 not in step or more < step[used + t + 1][0]:
                    step[used + t + 1] = (more, [*chosen, t])
        best = step
    return best[budget + len(parts)]


def probe_masks(together: np.ndarray, n: float, max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of any two fingerprints within ``max_bits`` bits."""
    p = np.diag(together) / n
    agree = p * p + (1 - p) * (1 - p)
    plans = [(*allocate(parts, agree, n, max_bits), parts)
             for m in range(1, max_bits + 2) for parts in [group_bits(together, n, m)]]
    _, thresholds, parts = min(plans, key=lambda plan: plan[0])
    return [sum(1 << b for b in part) & ~sum(1 << b for b in out)
            for part, t in zip(parts, thresholds) if t >= 0 for out in combinations(part, t)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """The mask with one of max_bits + 1 shares of the other bits added."""
    rest = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in rest[k::max_bits + 1]) for k in range(max_bits + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same sorted rows, dealt so that no bucket is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        mask, key = (batch[c].to_numpy() for c in ("mask", "key"))
        last = int(np.argmax((mask == mask[-1]) & (key == key[-1])))
        if last or (held and (held[-1]["mask"][-1], held[-1]["key"][-1]) != (batch["mask"][0], batch["key"][0])):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _bucket_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links from the smallest id of each group in one bucket to the others, found breadth first."""
    order = np.argsort(ids)
    prints, ids, waiting = prints[order], ids[order], np.arange(len(ids))
    while len(waiting):
        root, front, waiting = waiting[0], [waiting[0]], waiting[1:]
        while front and len(waiting):
            near = np.bitwise_count(prints[waiting] ^ prints[front.pop()]) <= max_bits
            front += waiting[near].tolist()
            yield np.stack((np.full(near.sum(), ids[root]), ids[waiting[near]]), axis=1)
            waiting = waiting[~near]


def _links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            mask, key, prints, ids = (table[c].to_numpy() for c in ("mask", "key", "fingerprint", "first"))
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            begins, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(key)]))
            pairs = begins[ends - begins == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
            found = [np.stack((ids[pairs], ids[pairs + 1]), axis=1)]
            for a, b in zip(begins[ends - begins > 2], ends[ends - begins > 2]):
                found += _bucket_links(prints[a:b], ids[a:b], max_bits)
            found = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])
    return links


def _in_buckets(prints: DataFrame, masks: Column) -> DataFrame:
    return (prints.select("fingerprint", "first", F.explode(masks).alias("mask"))
            .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) between the ids of fingerprints, enough to connect all within ``max_bits`` bits.

    ``prints`` holds each ``fingerprint`` once, with the id ``first`` that stands for it.
    """
    counts = (prints.select("fingerprint").mapInArrow(_bit_counts, "pair long, n double")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect())  # 4097 numbers, whatever the input
    numbers = np.zeros(4097)
    for pair, n in counts:
        numbers[pair] = n
    masks = probe_masks(numbers[:4096].reshape(64, 64), max(numbers[4096], 1), max_bits)
    waiting, ready = _in_buckets(prints, F.array(*[F.lit(_signed(m)) for m in masks])), []
    while True:
        large = checkpointed(waiting.groupBy("mask", "key").count().where(F.col("count") > BUCKET).select("mask", "key"))
        if large.isEmpty():
            break
        ready.append(waiting.join(large, ["mask", "key"], "left_anti"))
        finer = {m: finer_masks(m, max_bits) for m in masks}
        choose = F.create_map(*[c for m, more in finer.items()
                                for c in (F.lit(_signed(m)), F.array(*[F.lit(_signed(x)) for x in more]))])
        waiting = _in_buckets(waiting.join(large, ["mask", "key"], "left_semi"), choose[F.col("mask")])
        masks = sorted({x for more in finer.values() for x in more})
    for part in ready:
        waiting = waiting.unionByName(part)
    return (waiting.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(_links(max_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links can reach.  Equal
    fingerprints are linked, those of empty texts included.  Rows that repeat a
    doc_id count as one document; rows without a doc_id join a group but are
    never its smallest, so a group of such rows alone has no component_id.
    """
    hashed = checkpointed(docs.select("doc_id", simhash("text", shingle).alias("fingerprint")))
    prints = checkpointed(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first is not null"))
    groups = connected_components(checkpointed(near_links(prints, max_bits).distinct()))
    named = (prints.join(groups, F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return hashed.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents without those that resemble one with a smaller doc_id; rows without a doc_id stay."""
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints chain together by at most 3 differing bits."""
    docs = source_scan(spark, tables_dir, "documents")
    return near_duplicates(docs, shingle=3, max_bits=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
