"""Removes passages that already stand in a document with a smaller doc_id.

A passage counts from ``window`` words on.  Hashing the window at every word
would shuffle more than the texts themselves, so shorter anchors are hashed
first, and only at places whose number modulo a period lies in a difference
cover: a set of residues whose differences take every value.  Whatever the
places of two equal windows in their documents, some shift brings both to
residues of the cover, and the anchors there are equal too.  Anchors that occur
in several documents are then extended: all windows around them are hashed in
full, and each learns the smallest doc_id that holds it.

Hashes travel in packs.  Documents are dealt into groups, hashes into buckets,
and a bucket answers each group once.  Of the documents of a group that share a
hash, only the smallest and the greatest doc_id count, so a passage that a third
of all documents share costs two entries for each pack and group, never a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.text import runs, starts_of, utf8
from funnelkit.sources.tables import source_scan

#: Difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in runs of about this many bytes.
HASH_RUN = 4 << 20
#: Entries that are gathered before repeats among them are taken out.
HELD = 1 << 21
#: A group's texts, and those whose hashes a bucket holds, have at most about this many bytes.
GROUP_BYTES = 32 << 20

PACK = "bucket long, hashes binary, groups binary, ids binary"
ANSWER = "group long, hashes binary, ids binary"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, np.uint64) for x in (BASE, INVERSE))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(50).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class WordWindows:
    """Hashes of any stretch of words in several texts."""

    def __init__(self, texts: list[bytes]):
        words = [t.split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        joined = np.frombuffer(b" ".join(chain.from_iterable(words)), np.uint8)
        self.n, self.starts = counts, starts_of(counts)
        self.owner = np.repeat(np.arange(len(texts)), counts)
        self.place = np.arange(len(self.owner)) - self.starts[self.owner]
        self.left = counts[self.owner] - self.place  # words from here to the end of the text
        gaps = np.flatnonzero(joined == 0x20)
        self.begin, self.end = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))
        up, self.down = _powers(max(HASH_RUN, 1 << len(joined).bit_length()))
        self.sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_byte_values()[joined] * up[:len(joined)], out=self.sums[1:])

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` words that begin at these words."""
        begin = self.begin[at]
        mixed = (self.sums[self.end[at + length - 1]] - self.sums[begin]) * self.down[begin]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(BASE)
        return mixed ^ mixed >> np.uint64(29)


def _covered(at: np.ndarray, before: int, behind: int, n: int) -> np.ndarray:
    """Which of n places lie from ``before`` places in front of some ``at`` to ``behind`` after it."""
    change = np.zeros(n + before + behind + 2, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + before + behind + 1, -1)
    return np.cumsum(change)[before:before + n] > 0


Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _extremes(hashes: np.ndarray, groups: np.ndarray, ids: np.ndarray) -> Entries:
    """By hash, the entries with the smallest and the greatest id of each hash and group."""
    if not len(hashes):
        return hashes, groups, ids
    order = np.argsort(hashes, kind="stable")
    hashes, groups, ids = hashes[order], groups[order], ids[order]
    same = hashes[1:] == hashes[:-1]
    at = np.flatnonzero(np.append(same, False) | np.append(False, same))
    order = at[np.lexsort((ids[at], groups[at], hashes[at]))]  # most hashes occur once and are in place
    groups[at], ids[at] = groups[order], ids[order]
    first = np.ones(len(hashes), bool)
    first[1:] = ~same | (groups[1:] != groups[:-1])
    last = np.append(first[1:], True)
    least = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    keep = first | (last & (ids > least))
    return hashes[keep], groups[keep], ids[keep]


class _Gathered:
    """Entries that keep being added, reduced to their extremes whenever they have doubled."""

    def __init__(self):
        self.parts: list[Entries] = []
        self.held, self.limit = 0, HELD

    def add(self, *entries: np.ndarray) -> None:
        self.parts.append(entries)
        self.held += len(entries[0])
        if self.held >= self.limit:
            self.parts = [self.reduced()]
            self.held = len(self.parts[0][0])
            self.limit = max(HELD, 2 * self.held)

    def reduced(self) -> Entries:
        return _extremes(*map(np.concatenate, zip(*self.parts)))


class _Plan:
    """Lengths and residues for one window length."""

    def __init__(self, window: int, buckets: int):
        self.window, self.buckets = window, buckets
        self.period = max(p for p in COVERS if p <= max(1, (window + 1) // 2))
        self.anchor = window - self.period + 1
        self.residues = np.isin(np.arange(self.period), COVERS[self.period])

    def anchors(self, words: WordWindows) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors."""
        at = np.flatnonzero(self.residues[words.place % self.period] & (words.left >= self.anchor))
        return at, words.hashes(at, self.anchor)

    def pack(self, gathered: _Gathered) -> pa.RecordBatch:
        """One row for each bucket."""
        hashes, groups, ids = gathered.reduced()
        edges = np.searchsorted(hashes, np.arange(self.buckets, dtype=np.uint64) * np.uint64((1 << 64) // self.buckets))
        rows = [(k, a, b) for k, (a, b) in enumerate(zip(edges.tolist(), [*edges[1:].tolist(), len(hashes)])) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in rows], pa.int64()), *(pa.array([c[a:b].tobytes() for _, a, b in rows], pa.binary()) for c in (hashes, groups, ids))],
            ["bucket", "hashes", "groups", "ids"])


def _documents(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, ids, which have no id, groups) of runs of documents."""
    texts = list(chain.from_iterable(map(utf8, table["text"].chunks))) if isinstance(table, pa.Table) else utf8(table["text"])
    ids = table["doc_id"].cast(pa.int64())
    missing = np.asarray(ids.is_null())
    ids, groups = ids.fill_null(0).to_numpy(), table["group"].to_numpy()
    at = 0
    for run in runs(texts, HASH_RUN):
        part = slice(at, at + len(run))
        yield run, ids[part], missing[part], groups[part]
        at += len(run)


def _send_anchors(plan: _Plan):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered()
        for batch in batches:
            for texts, ids, missing, groups in _documents(batch):
                words = WordWindows(texts)
                at, hashes = plan.anchors(words)
                own = words.owner[at]
                named = ~missing[own]
                gathered.add(hashes[named], groups[own[named]], ids[own[named]])
                if gathered.held > HELD // 2 and gathered.limit > HELD:  # mostly different hashes: nothing more to save
                    yield plan.pack(gathered)
                    gathered = _Gathered()
        if gathered.parts:
            yield plan.pack(gathered)
    return send


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hash in several documents: the smallest id, told to each group with another document that has it."""
    def answer(gathered: _Gathered) -> pa.RecordBatch:
        hashes, groups, ids = map(np.concatenate, zip(*gathered.parts))
        order = np.lexsort((ids, hashes))
        hashes, groups, ids = hashes[order], groups[order], ids[order]
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        least = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        later = ids > least
        # Documents that hold the smallest id need the anchor too: their windows are what later ones repeat.
        shared = np.logical_or.reduceat(later, np.flatnonzero(new))[np.cumsum(new) - 1]
        hashes, groups, least = hashes[shared], groups[shared], least[shared]
        order = np.argsort(groups, kind="stable")  # stays sorted by hash inside a group
        hashes, groups, least = hashes[order], groups[order], least[order]
        one = np.ones(len(hashes), bool)
        one[1:] = (hashes[1:] != hashes[:-1]) | (groups[1:] != groups[:-1])
        hashes, groups, least = hashes[one], groups[one], least[one]
        cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else np.empty(0, np.int64)
        spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(groups)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(groups[cuts]), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in (hashes, least))],
            ["group", "hashes", "ids"])

    bucket, gathered = None, _Gathered()
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("bucket", "hashes", "groups", "ids"))):
            if row[0] != bucket and gathered.parts:
                yield answer(gathered)
                gathered = _Gathered()
            bucket = row[0]
            gathered.add(*map(np.frombuffer, row[1:], (np.uint64, np.int64, np.int64)))
    if gathered.parts:
        yield answer(gathered)


def _told(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that a group was told of, in order, and the smallest id of each."""
    hashes, ids = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("ids", np.int64)))
    order = np.argsort(hashes)
    return hashes[order], ids[order]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are known, and where."""
    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return (known[at] == wanted if len(known) else np.zeros(len(wanted), bool)), at


def _send_windows(plan: _Plan):
    def send(docs: pa.Table, told: pa.Table) -> pa.Table:
        known, _ = _told(told)
        gathered = _Gathered()
        for texts, ids, missing, groups in _documents(docs) if len(known) else ():
            words = WordWindows(texts)
            at, hashes = plan.anchors(words)
            shared, _ = _find(known, hashes)
            around = _covered(at[shared], plan.period - 1, 0, len(words.owner))
            at = np.flatnonzero(around & (words.left >= plan.window) & ~missing[words.owner])
            gathered.add(words.hashes(at, plan.window), groups[words.owner[at]], ids[words.owner[at]])
        return pa.Table.from_batches([plan.pack(gathered)] if gathered.parts else [], PACK_SCHEMA)
    return send


PACK_SCHEMA = pa.schema([("bucket", pa.int64()), ("hashes", pa.binary()), ("groups", pa.binary()), ("ids", pa.binary())])


def _strip(plan: _Plan):
    def strip(docs: pa.Table, told: pa.Table) -> pa.Table:
        known, least = _told(told)
        columns: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for texts, ids, missing, _ in _documents(docs):
            words = WordWindows(texts)
            gone = np.zeros(len(words.owner), bool)
            if len(known):
                at = np.flatnonzero((words.left >= plan.window) & ~missing[words.owner])
                found, where = _find(known, words.hashes(at, plan.window))
                at, where = at[found], where[found]
                gone = _covered(at[least[where] < ids[words.owner[at]]], 0, plan.window - 1, len(gone))
            removed = np.bincount(words.owner, gone, len(texts)).astype(np.int64)
            for text, start, n, less in zip(texts, words.starts.tolist(), words.n.tolist(), removed.tolist()):
                own = text.split()
                if less:
                    own = [own[k] for k in np.flatnonzero(~gone[start:start + n]).tolist()]
                columns["kept"].append(b" ".join(own).decode())
            columns["n_words"] += words.n.tolist()
            columns["n_removed"] += removed.tolist()
        return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "n_words": pa.array(columns["n_words"], pa.int64()),
                         "n_removed": pa.array(columns["n_removed"], pa.int64()), "kept": pa.array(columns["kept"], pa.string())})
    return strip


def _buckets_and_groups(n_bytes: int, parts: int) -> tuple[int, int]:
    """How many buckets and groups texts of ``n_bytes`` need, so that one fits a task's memory and each of ``parts`` tasks has work."""
    least = n_bytes // GROUP_BYTES + 1
    return tuple(1 << (max(least, wanted) - 1).bit_length() for wanted in (parts, 2 * parts))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row: its text without words that a smaller doc_id also has.

    A word goes if a window of ``window`` words over it also stands in a document
    with a smaller doc_id, judged on the texts as given.  ``kept`` joins the rest
    by single spaces.  Null texts have no words.  Rows that share a doc_id never
    count as each other's copies, and rows without one keep their whole text.
    Windows are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0]
    buckets, groups = _buckets_and_groups(n_bytes or 0, parts)
    plan = _Plan(window, buckets)
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))

    def answers(packs: DataFrame) -> DataFrame:
        return packs.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_answers, ANSWER).groupBy("group")

    anchors = answers(texts.mapInArrow(_send_anchors(plan), PACK))
    windows = answers(texts.groupBy("group").cogroup(anchors).applyInArrow(_send_windows(plan), PACK))
    return texts.groupBy("group").cogroup(windows).applyInArrow(_strip(plan), "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one's passages of 50 words or more, and a digest of the rest."""
    docs = source_scan(spark, tables_dir, "documents")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
