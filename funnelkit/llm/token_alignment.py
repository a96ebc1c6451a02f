"""Aligns the tokens of two vocabularies over the same texts.

A byte-level and a sentencepiece tokenizer cut the same bytes differently.  Where
tokens of both end at one byte, the text falls into groups, and every token of one
vocabulary is linked to every token of the other in its group.  The libraries'
spans are coarse cuts: character offsets of the first, spans of the second.  Tokens
that share a character, and byte-fallback tokens, are placed by their decoded bytes.

How many documents hold a link tells which tokens correspond, so the counts need the
whole corpus.  Texts are worked through in packs.  A pack lists its different
links once, the corpus-wide counts come back to the pack, and each document adds up
its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.pieces import PieceStore, encoded_runs, kept_by_worker
from funnelkit.llm.text import starts_of, tokenizer_path, utf8
from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

#: Bytes of text in a pack.
PACK_BYTES = 16 << 20
#: Both tokenizers cut in front of a space between a character other than a space and a visible one.
_CUT = re.compile(rb"(?<=[^ ]) (?=[!-~\xc3-\xe0\xe4-\xf4])")
#: Spaces at which a text must not be cut.
_KEPT_SPACE = re.compile(rb"(?:\A| ) | (?:[^!-~\xc3-\xe0\xe4-\xf4]|\Z)")
#: Pieces that can stand side by side in one text without touching each other's tokens.
_PLAIN = re.compile(rb"[!-~\xc3-\xe0\xe4-\xf4](?:.*[^ ])?", re.DOTALL)
#: Sentencepiece's sign for a space; a text that holds it can't be told from one with a space.
SPACE_SIGN = "▁"
#: Bits for an id of the second vocabulary in a link.
SHIFT = 24
PIECES_AT_ONCE = 1024


def joint_pieces(text: bytes) -> list[bytes]:
    """The text cut where tokens of both vocabularies end; each piece lacks the space in front of it."""
    return _CUT.split(text) if _KEPT_SPACE.search(text) else text.split(b" ")


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, others follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _exact_ends(coarse: np.ndarray, shared: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end in bytes: by their spans, or by their decoded bytes where a span doesn't tell."""
    return np.where(shared, np.cumsum(lengths), coarse)


def _by_group(groups: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in each group, how often each occurs, and how many each group has."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=n)


class Alignments(PieceStore):
    """For each distinct piece: token counts, groups, links with how often each occurs, and the groups written out.

    A piece's numbers are its tokens in the first and second vocabulary (-1 if
    the tokens don't give back the text), its groups, and then pairs of a link and its count.
    """

    dtype = np.int64
    HEAD = 3

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str, bound: int = 600_000):
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        alphabet = byte_level_alphabet()
        tokens = self.a.get_vocab()
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_SIGN, " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.decimals = [b"%d" % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        super().__init__(None, bound)

    def _clear(self) -> None:
        super()._clear()
        self.written: list[bytes] = []

    def _encode_new(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sign = SPACE_SIGN.encode()
        found = []
        for plain, run in groupby(new, lambda p: _PLAIN.fullmatch(p) is not None and sign not in p):
            run = list(run)
            step = PIECES_AT_ONCE if plain else 1
            found += [self._align_text(run[i:i + step]) for i in range(0, len(run), step)]
        return tuple(map(np.concatenate, zip(*found)))

    def _align_text(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b" " + b" ".join(pieces)
        characters = text.decode()
        coded = self.a.encode(characters, add_special_tokens=False)
        a_ids, spans = np.array(coded.ids, np.int64), np.array(coded.offsets, np.int64).reshape(-1, 2)
        cuts = self.b.encode(characters[1:], return_type="proto").pieces
        b_ids, begins, ends = (np.array(x, np.int64) for x in zip(*[(p.id, p.begin, p.end) for p in cuts])) if cuts else [np.empty(0, np.int64)] * 3
        if any(b"".join(map(x.__getitem__, ids.tolist())) != text for x, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            self.written += [b""] * len(pieces)
            return np.tile([-1, 0, 0], len(pieces)), np.full(len(pieces), self.HEAD)
        if len(characters) < len(text):  # places in characters become places in bytes
            points = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
            widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            place = np.concatenate(([0], np.cumsum(widths)))
        else:
            place = np.arange(len(text) + 1)
        shared = np.zeros(len(a_ids), bool)
        shared[:-1] = spans[1:, 0] < spans[:-1, 1]
        a_ends = _exact_ends(place[spans[:, 1]], shared, self.a_lengths[a_ids])
        # Spans of the second vocabulary count bytes and leave out the space that it puts in front.
        b_ends = _exact_ends(ends + 1, begins == ends, self.b_lengths[b_ids])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group, n = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), len(common)
        # A piece ends where a group does.
        last = np.searchsorted(common, np.cumsum([len(p) + 1 for p in pieces]))
        piece = np.searchsorted(last, np.arange(n))
        a, a_times, a_each = _by_group(a_group, a_ids, n)
        b, b_times, b_each = _by_group(b_group, b_ids, n)
        size = a_each * b_each
        group = np.repeat(np.arange(n), size)
        at = np.arange(len(group)) - starts_of(size)[group]
        i, j = starts_of(a_each)[group] + at // b_each[group], starts_of(b_each)[group] + at % b_each[group]
        self.written += self._write(a_ids, a_group, b_ids, b_group, last)
        each = np.bincount(piece[group], minlength=len(pieces))
        numbers = np.empty(self.HEAD * len(pieces) + 2 * len(group), np.int64)
        starts = self.HEAD * np.arange(len(pieces)) + 2 * starts_of(each)
        for k, tokens in enumerate((piece[a_group], piece[b_group], piece)):
            numbers[starts + k] = np.bincount(tokens, minlength=len(pieces))
        at = self.HEAD * (piece[group] + 1) + 2 * np.arange(len(group))
        numbers[at], numbers[at + 1] = a[i] << SHIFT | b[j], a_times[i] * b_times[j]
        return numbers, self.HEAD + 2 * each

    def _write(self, a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, last: np.ndarray) -> list[bytes]:
        """The groups of each piece as text: ids of both vocabularies, "|" between them and ";" between groups."""
        side = np.concatenate((2 * a_group, 2 * b_group + 1))
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate((a_ids, b_ids))[order]
        ends = np.append(side[1:] != side[:-1], True)
        signs = np.where(ends, np.where(side % 2, np.where(np.isin(side >> 1, last), 3, 2), 1), 0)
        parts = [b""] * (2 * len(ids))
        parts[::2] = map(self.decimals.__getitem__, ids.tolist())
        parts[1::2] = map((b",", b"|", b";", b"\n").__getitem__, signs.tolist())
        return b"".join(parts).split(b"\n")[:-1]

    def heads(self, slots: np.ndarray) -> np.ndarray:
        """Tokens of both vocabularies and groups, by slot."""
        return self._ids.room[self._starts.room[slots][:, None] + np.arange(self.HEAD)]

    def links(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of these slots and how often each occurs, and how many each slot has."""
        each = (self.lengths[slots] - self.HEAD) // 2
        at = np.repeat(self._starts.room[slots] + self.HEAD - 2 * starts_of(each), each) + 2 * np.arange(each.sum())
        return self._ids.room[at], self._ids.room[at + 1], each


def _run_links(store: Alignments, owners: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, link, how often) for a run of texts, each pair once and in order."""
    held, times = np.unique(owners << 32 | slots, return_counts=True)
    link, often, each = store.links(held & 0xFFFFFFFF)
    owner, often = np.repeat(held >> 32, each), often * np.repeat(times, each)
    order = np.lexsort((link, owner))
    owner, link, often = owner[order], link[order], often[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (link[1:] != link[:-1]))) if len(owner) else order
    return owner[first], link[first], np.add.reduceat(often, first) if len(owner) else often


PACK = {"pack": pa.int64(), "doc_id": pa.list_(pa.int64()), "heads": pa.list_(pa.int64()), "digests": pa.list_(pa.string()),
        "n_held": pa.list_(pa.int64()), "places": pa.binary(), "often": pa.binary(), "links": pa.list_(pa.int64()), "docs": pa.list_(pa.int64())}
PACK_SCHEMA = ("pack long, doc_id array<long>, heads array<long>, digests array<string>, n_held array<long>, places binary, "
               "often binary, links array<long>, docs array<long>")
_CODEC = "zstd"


def _pressed(numbers: np.ndarray) -> bytes:
    raw = numbers.astype("<i8").tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, _CODEC, asbytes=True)


def _unpressed(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), _CODEC), "<i8")


def _packs(byte_vocabulary: str, piece_vocabulary: str):
    def pack(number: int, doc_ids: list, heads: list, digests: list, counts: list, links: list, often: list) -> pa.RecordBatch:
        different, places, docs = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        # A document's links are in order, so steps between their places are small and compress well.
        row = [number, doc_ids, np.concatenate(heads).ravel(), digests, np.concatenate(counts), _pressed(np.diff(places, prepend=0)),
               _pressed(np.concatenate(often)), different, docs]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, PACK.values())], list(PACK))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = kept_by_worker(_open, f"{byte_vocabulary}\n{piece_vocabulary}")
        number, size = TaskContext.get().partitionId() << 32, 0
        parts = [[] for _ in range(6)]
        for batch in batches:
            texts, doc_ids = utf8(batch["text"]), batch["doc_id"].to_pylist()
            done = 0
            for owners, slots in encoded_runs(texts, store, joint_pieces, whole=True):
                n = int(owners[-1]) + 1 - done
                own = owners - done
                heads = store.heads(slots)
                told = np.array([bool(t) for t in texts[done:done + n]])
                told[own[heads[:, 0] < 0]] = False
                good = told[own]
                counts = np.stack([np.bincount(own[good], heads[good, k], n) for k in range(store.HEAD)], axis=1).astype(np.int64)
                written = list(map(store.written.__getitem__, slots.tolist()))
                ends = np.cumsum(np.bincount(own, minlength=n)).tolist()
                digests = [hashlib.sha256(b";".join(written[a:b])).hexdigest() if t else "" for a, b, t in zip([0, *ends], ends, told.tolist())]
                owner, link, often = _run_links(store, own[good], slots[good])
                for part, more in zip(parts, (doc_ids[done:done + n], counts, digests, np.bincount(owner, minlength=n), link, often)):
                    part += more if isinstance(more, list) else [more]
                size += sum(map(len, texts[done:done + n]))
                done += n
                if size >= PACK_BYTES:
                    yield pack(number, *parts)
                    number, size, parts = number + 1, 0, [[] for _ in range(6)]
        if parts[0]:
            yield pack(number, *parts)
    return make


def _open(vocabularies: str) -> Alignments:
    return Alignments(*vocabularies.split("\n"))


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _add_up(packs: pa.Table, counts: pa.Table) -> pa.Table:
    """The sums of each document of a pack, given the corpus-wide counts of the pack's links."""
    docs, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    place = counts["place"].to_numpy()
    docs[place], best[place] = counts["docs"].to_numpy(), counts["best"].to_numpy()
    row = packs.slice(0, 1).to_pylist()[0]
    places, often = np.cumsum(_unpressed(row["places"])), _unpressed(row["often"])
    owner = np.repeat(np.arange(len(row["doc_id"])), row["n_held"])

    def total(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(row["doc_id"]), np.int64)
        np.add.at(out, owner, values)
        return out
    heads = np.array(row["heads"], np.int64).reshape(-1, Alignments.HEAD)
    columns = [pa.array(row["doc_id"], pa.int64()), *map(pa.array, heads.T.copy()), pa.array(total(often)), pa.array(total(often * best[places])),
               pa.array(total(often * docs[places])), pa.array(row["digests"], pa.string())]
    return pa.table(columns, [c.split()[0] for c in RESULT.split(", ")])


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common
    ends and ``n_links`` the pairs of tokens inside them.  A link's count is the number
    of documents that hold it; ``n_best`` counts the links whose count is the highest that their
    first token has, and ``count_sum`` adds up all counts.  ``groups_sha256`` is a digest of the groups.

    Null and empty texts, and texts that one vocabulary can't give back, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    packs = checkpointed(docs.select("doc_id", "text").mapInArrow(_packs(byte_vocabulary, piece_vocabulary), PACK_SCHEMA))
    links = (packs.select("pack", F.posexplode(F.arrays_zip("links", "docs")).alias("place", "held"))
             .select(F.col("pack").alias("of_pack"), "place", F.col("held.links").alias("link"), F.col("held.docs").alias("docs")))
    counts = links.groupBy("link").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("link", SHIFT))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("link", F.col("docs").alias("all_docs"), (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    answers = links.join(counts, "link").select("of_pack", "place", F.col("all_docs").alias("docs"), "best")
    return packs.drop("links", "docs").groupBy("pack").cogroup(answers.groupBy("of_pack")).applyInArrow(_add_up, RESULT)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document's byte-level tokens with its sentencepiece tokens."""
    return align_tokens(source_scan(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
