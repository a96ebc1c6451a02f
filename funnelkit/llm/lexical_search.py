"""Ranks documents for each item of a benchmark by the words they share.

Only the items' own terms matter for a score, so a document shrinks to the counts
of those terms.  Documents of a task are sorted by their terms, most frequent
first, and so form a trie in which documents with the same frequent terms share a
path.  Each subtree knows the greatest count of every term and the least length
norm inside, which bound the score of all its documents.  For every item the trie is
walked depth first, most promising branch first, and a subtree whose bound does not reach
the item's k-th best score so far is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.text import runs, starts_of, utf8
from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

#: ASCII letters in lower case and digits; other ASCII characters separate terms.
FOLD = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: Documents in one trie and at the end of a path, if they differ; items searched at a time.
TRIE, LEAF, TOGETHER = 8192, 16, 256
#: Bytes of items whose terms are looked for in one pass over the documents.
BLOCK_BYTES = 1 << 20
#: Stands for a missing doc_id, which comes last.
NO_ID = (1 << 63) - 1


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def _term_counts(vocabulary: dict[bytes, int]):
    """Number of terms, and counts of the vocabulary's terms, for every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID)
            done = 0
            for run in runs(utf8(batch["text"])):
                found, lengths = [], []
                for words in map(terms, run):
                    found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
                    lengths.append(len(words))
                own, term = np.repeat(np.arange(len(run)), lengths), np.concatenate(found)
                keys, counts = np.unique((own << 32 | term)[term >= 0], return_counts=True)
                offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(keys >> 32, minlength=len(run))))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, counts)]
                yield pa.RecordBatch.from_arrays([doc_ids.slice(done, len(run)), pa.array(lengths, pa.int64()), *lists],
                                                 ["doc_id", "n", "terms", "counts"])
                done += len(run)
    return count


def _part_score(weight: np.ndarray, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score: more for a greater count, less for a greater length norm."""
    return weight * (1_000_000_000 * count // (1000 * count + 12 * norm))


class _Trie:
    """Documents sorted by their terms, with the subtrees that they form.

    Terms are numbered by frequency, most frequent first.  ``kids[i]`` lists a
    subtree's own subtrees; one without any is a leaf with the documents from ``low[i]`` to ``high[i]``.
    """

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, lengths: np.ndarray, term: np.ndarray, count: np.ndarray):
        starts = starts_of(lengths)
        paths = [term[a:a + n].astype(">u4").tobytes() for a, n in zip(starts.tolist(), lengths.tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.doc_ids, self.norms, self.lengths = doc_ids[order], norms[order], lengths[order]
        self.starts = np.append(starts_of(self.lengths), len(term))
        at = np.arange(len(term)) + np.repeat(starts[order] - self.starts[:-1], self.lengths)
        self.term, self.count = term[at], count[at]
        self.kids, self.low, self.high = [], [], []
        self._grow(0, len(order))

    def _grow(self, low: int, high: int) -> None:
        """Subtrees of the whole trie; parents come before their kids."""
        waiting = [(low, high, 0, None)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            node = len(self.kids)
            self.kids.append([])
            self.low.append(low)
            self.high.append(high)
            if parent is not None:
                self.kids[parent].append(node)
            # The first and last path tell how far all paths between them agree.
            shortest = min(self.lengths[low], self.lengths[high - 1])
            first, last = (self.term[self.starts[i]:self.starts[i] + shortest] for i in (low, high - 1))
            differ = np.flatnonzero(first[depth:] != last[depth:])
            depth += int(differ[0]) if len(differ) else int(shortest) - depth
            if high - low <= LEAF or (not len(differ) and self.lengths[low] == self.lengths[high - 1]):
                continue
            own = np.arange(low, high)
            step = np.where(self.lengths[own] > depth, self.term[np.minimum(self.starts[own] + depth, len(self.term) - 1)], -1)
            begin = low
            for end in (low + 1 + np.flatnonzero(step[1:] != step[:-1])).tolist() + [high]:
                # Neighbouring branches that are small together end in one leaf.
                if end - begin > LEAF and begin < (cut := self._branch_start(step, low, end)):
                    waiting.append((begin, cut, depth, node))
                    begin = cut
                if end == high or end - begin >= LEAF:
                    waiting.append((begin, end, depth, node))
                    begin = end

    @staticmethod
    def _branch_start(step: np.ndarray, low: int, end: int) -> int:
        """Where the branch that ends at ``end`` begins."""
        return low + int(np.searchsorted(step[:end - low], step[end - 1 - low]))

    def bounds(self, column: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The most that each term can add to a score inside each subtree; ``column`` places terms, -1 leaves one out."""
        n = len(self.kids)
        most, least = np.zeros((n, len(weight)), np.int64), np.array([self.norms[a:b].min() for a, b in zip(self.low, self.high)])
        leaf = np.array([not k for k in self.kids])
        leaves = np.flatnonzero(leaf)[np.argsort(np.array(self.low)[leaf])]
        docs = np.repeat(leaves, np.array(self.high)[leaves] - np.array(self.low)[leaves])
        node, place = np.repeat(docs, self.lengths), column[self.term]
        np.maximum.at(most.ravel(), (node * len(weight) + place)[place >= 0], self.count[place >= 0])
        for i in range(n - 1, -1, -1):
            if self.kids[i]:
                most[i] = most[self.kids[i]].max(axis=0)
        return _part_score(weight, most, least[:, None])

    def search(self, bound: list[int], wanted: np.ndarray, place: np.ndarray, parts: np.ndarray, best: list[tuple[int, int]],
               k: int) -> list[tuple[int, int]]:
        """The k best (-score, doc_id) of this trie and ``best``.

        ``wanted[place]`` is how often the item holds the documents' terms, and ``parts`` what each adds to a score.
        """
        waiting = [0]
        while waiting:
            node = waiting.pop()
            least = -best[-1][0] if len(best) == k else 1
            if bound[node] < least:
                continue
            if self.kids[node]:
                waiting += sorted(self.kids[node], key=bound.__getitem__)
                continue
            low, high = self.low[node], self.high[node]
            a, b = self.starts[low], self.starts[high]
            scores = np.add.reduceat(parts[a:b] * wanted[place[a:b]], self.starts[low:high] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted(best + list(zip((-scores[good]).tolist(), self.doc_ids[low + good].tolist())))[:k]
        return best


def _search(items: list[list[tuple[int, int]]], number: np.ndarray, weights: np.ndarray, k: int):
    """``items`` hold (term, times); ``number`` is each term's place by frequency, which ``items`` and ``weights`` go by."""
    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[_Trie]:
        held, docs = [], 0
        for batch in batches:
            held.append(batch)
            docs += len(batch)
            if docs >= TRIE:
                yield from make(held)
                held, docs = [], 0
        if held:
            yield from make(held)

    def make(batches: list[pa.RecordBatch]) -> Iterator[_Trie]:
        table = pa.Table.from_batches(batches).combine_chunks()
        for at in range(0, len(table), TRIE):
            part = table.slice(at, TRIE).combine_chunks()
            lists = part["terms"].combine_chunks()
            lengths = np.diff(np.asarray(lists.offsets)).astype(np.int64)
            term, count = (np.asarray(part[c].combine_chunks().flatten()).astype(np.int64) for c in ("terms", "counts"))
            term = number[term]
            order = np.lexsort((term, np.repeat(np.arange(len(lengths)), lengths)))
            yield _Trie(part["doc_id"].to_numpy(), part["norm"].to_numpy(), lengths, term[order], count[order])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for trie in tries(batches):
            parts = _part_score(weights[trie.term], trie.count, np.repeat(trie.norms, trie.lengths))
            for at in range(0, len(items), TOGETHER):
                some = items[at:at + TOGETHER]
                used = np.unique([t for item in some for t, _ in item]).astype(np.int64)
                column = np.full(len(weights), -1)
                column[used] = np.arange(len(used))
                bounds, place = trie.bounds(column, weights[used]), column[trie.term]
                for i, item in enumerate(some, at):
                    if item:
                        term, times = np.array(item).T
                        wanted = np.zeros(len(used) + 1, np.int64)  # the last is for terms of other items
                        wanted[column[term]] = times
                        best[i] = trie.search((bounds[:, column[term]] @ times).tolist(), wanted, place, parts, best[i], k)
        rows = [(i, doc_id, -score) for i, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (list(zip(*rows)) or [()] * 3)], ["item", "doc_id", "score"])
    return search


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``rank_documents`` for items that fit one pass."""
    listed = items.select("item_id", "text").collect()
    words = [terms((i.text or "").encode()) for i in listed]
    vocabulary = {w: i for i, w in enumerate(sorted({w for item in words for w in item}))}
    counted = checkpointed(docs.select("doc_id", "text").mapInArrow(_term_counts(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"))
    size = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = size[0], size[1] or 0
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    by_frequency = np.argsort(-holders, kind="stable")
    number = np.argsort(by_frequency)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders[by_frequency]], np.int64)
    wanted = []
    for item in words:
        term, times = np.unique(np.array([number[vocabulary[w]] for w in item], np.int64), return_counts=True)
        wanted.append(list(zip(term.tolist(), times.tolist())))
    norm = F.lit(75) + F.expr(f"(25L * n * {n_docs}L) div {max(n_terms, 1)}L")
    spark = docs.sparkSession
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(listed)], "item long, item_id long")
    found = (counted.where(F.size("terms") > 0).select("doc_id", norm.alias("norm"), "terms", "counts")
             .mapInArrow(_search(wanted, number, weights, k), "item long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each item, ties to the smaller doc_id.

    A shared term adds more the fewer documents hold it, the more often the
    document does and the shorter the document is; only scores above 0 count.
    Null and empty texts have no terms.  A missing doc_id comes last among ties, and repeated rows
    are ranked one by one, those of items too.  Items go through the documents in blocks.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_rank_block(docs, items.where(block == i), k) for i in range(blocks)])


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return rank_documents(source_scan(spark, tables_dir, "documents"), source_scan(spark, tables_dir, "benchmark"), 20)
