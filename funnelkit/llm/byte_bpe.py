"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is first cut into slices, then the bytes of each slice are merged pair by
pair, lowest rank first.  The cuts follow this pattern, which is never run as one:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point has a class (letter, number, white space, other).  Reading a
text, a code point either keeps the state "slice that began at p" or sets a new
p.  Chains of such transitions combine associatively into the last one that
sets, so a running maximum finds the slice of every code point at once.  Each
distinct slice is merged once per worker and kept; the offsets of the slices in
the ids come along for decoding.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.pieces import PieceStore, kept_by_worker, segments
from funnelkit.llm.text import RUN_BYTES, starts_of, tokenizer_path, utf8
from funnelkit.sources.tables import source_scan

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points that \\s matches.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Endings that stay with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    first = "".join(unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    letters = np.frombuffer(first.encode(), np.uint8)
    classes = np.where(letters == ord("L"), LETTER, np.where(letters == ord("N"), NUMBER, OTHER)).astype(np.uint8)
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def slice_starts(points: np.ndarray) -> np.ndarray:
    """Where each slice of a text begins, given the text's code points."""
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    at = np.arange(n)
    kind = code_point_classes()[points]
    changes = np.ones(n, bool)
    changes[1:] = kind[1:] != kind[:-1]
    sets = changes.copy()
    # The last white-space character before a visible one begins a slice: a space takes the visible run along.
    last_white = np.zeros(n, bool)
    last_white[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE)
    sets |= last_white
    taken = np.zeros(n, bool)
    taken[1:] = last_white[:-1] & (points[:-1] == 0x20)
    sets &= ~taken
    # An apostrophe that begins a slice takes one of the endings along, and the next slice begins behind it.
    padded = np.concatenate((points, np.zeros(3, points.dtype)))
    quotes = at[sets & (points == 0x27)]
    for ending in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for k, c in enumerate(ending, 1):
            fits &= padded[quotes + k] == ord(c)
        sets[quotes[fits] + 1] = False
        behind = quotes[fits] + 1 + len(ending)
        sets[behind[behind < n]] = True
        quotes = quotes[~fits]
    # Transitions that keep the state are 0, those that set it name their place; a running maximum composes them.
    began = np.maximum.accumulate(np.where(sets, at, 0))
    return at[began == at]


def slices(text: bytes) -> list[bytes]:
    """The text's slices as bytes."""
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    starts = slice_starts(points)
    if len(points) != len(text):  # places in code points become places in bytes
        starts = starts_of(1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF))[starts]
    cuts = [*starts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


#: Slices over this many bytes are merged with a heap, whose cost grows in proportion to their length.
LONG_SLICE = 256


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: the adjoining pair of lowest rank, leftmost first, is merged until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_SLICE:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks) + 256
    order = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while order and (best := min(order)) != none:
        i = order.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(order):
            order[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges, with candidate pairs in a heap; ``after[i]`` ends the part that begins at i."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        middle = after[i]
        if not middle or middle == n or after[middle] != end:  # one of the parts has been merged since
            continue
        after[i], after[middle] = end, 0
        before[end] = i
        for a, b in ((before[i], end), (i, after[end] if end < n else 0)):
            if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                heapq.heappush(waiting, (rank, a, b))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class ByteBpe:
    """Encoder and decoder of one file of base64 tokens and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.store = PieceStore(lambda new: [merge_pairs(p, self.ranks) for p in new], bound=400_000)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and where each slice's ids begin."""
        ids, offsets, held = [], [], 0
        for _, part in segments([text], RUN_BYTES):
            slots = self.store.look_up(slices(part))
            ids.append(self.store.ids_of(slots))
            offsets.append(held + starts_of(self.store.lengths[slots]))
            held += len(ids[-1])
        return np.concatenate(ids), np.concatenate(offsets)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_text(text: Column | str, vocabulary: str) -> Column:
    """Token ids of each text, the place in them where each slice begins, and whether they decode to the text.

    An empty or null text has no ids.  Special tokens are ordinary text.
    """
    @F.arrow_udf("ids array<int>, offsets array<int>, intact boolean")
    def encode(column: pa.Array) -> pa.Array:
        coder = kept_by_worker(ByteBpe, vocabulary)
        lists, intact = ([], []), []
        for one in utf8(column):
            for into, numbers in zip(lists, ids_and_offsets := coder.encode(one)):
                into.append(numbers.astype(np.int32))
            intact.append(coder.decode(ids_and_offsets[0]) == one)
        arrays = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)]).astype(np.int32),
                                           np.concatenate(x) if x else np.empty(0, np.int32)) for x in lists]
        return pa.StructArray.from_arrays([*arrays, pa.array(intact, pa.bool_())], ["ids", "offsets", "intact"])
    return encode(text)


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The bytes that token ids stand for; null ids give empty bytes."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        coder = kept_by_worker(ByteBpe, vocabulary)
        return pa.array([coder.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in column], pa.binary())
    return decode(ids)


def _round_trip(vocabulary: str):
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(column: pa.Array) -> pa.Array:
        coder = kept_by_worker(ByteBpe, vocabulary)
        decimal = _decimals(len(coder.tokens))
        rows = []
        for text in utf8(column):
            ids, _ = coder.encode(text)
            rows.append((len(ids), hashlib.sha256(b",".join(map(decimal.__getitem__, ids.tolist()))).hexdigest(),
                         hashlib.sha256(coder.decode(ids)).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


@lru_cache(maxsize=1)
def _decimals(n: int) -> list[bytes]:
    return [b"%d" % i for i in range(n)]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    Ids and texts stay on the worker that made them.  Null and empty texts have
    no tokens; repeated rows give repeated results.
    """
    return docs.select("doc_id", _round_trip(vocabulary)("text").alias("_coded")).select("doc_id", "_coded.*")


def encoded_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, source, lang, ids, offsets, intact) for every row; ``intact`` tells whether the ids decode to the text."""
    return (docs.select("doc_id", "source", "lang", encode_text("text", vocabulary).alias("_coded"))
            .select("doc_id", "source", "lang", "_coded.*"))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both."""
    return encode_documents(source_scan(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
