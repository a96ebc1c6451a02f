"""Token ids of texts, with each distinct piece of text encoded once per worker.

Byte-level tokenizers first cut a text by a pattern and then merge bytes inside
each cut, so a text may be cut beforehand wherever the pattern always cuts: in
front of a space that a visible character follows.  Words repeat far more often
than texts do, so a worker keeps the ids of the pieces it has seen and looks the
rest up.  The store is emptied when it reaches its bound.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np

from funnelkit.llm.text import RUN_BYTES, starts_of

#: White space around a space, where cutting at every space could split one token.  Bytes that may
#: end or begin a white-space character outside ASCII count too, and so does "<", which may begin a
#: special token.
_CROWDED = re.compile(rb"[\x09-\x0d \x80-\xbf] (?:[\x09-\x0d <\xc2\xe1-\xe3]|\Z)")
_CUT = re.compile(rb"(?= [!-;=-~\xc3-\xe0\xe4-\xf4])")
#: Pieces that a cut always sets apart from what stands in front of their space.
VISIBLE_START = re.compile(rb"[!-;=-~\xc3-\xe0\xe4-\xf4]")
#: Where a long text may be cut: in front of a space between two visible characters.
_LONG_CUT = re.compile(rb"(?<=[!-~])(?= [!-;=-~])")

Piece = bytes | tuple[bytes]


def spaced_pieces(text: bytes) -> list[Piece]:
    """The text's pieces: plain bytes stand for a space and these bytes, a 1-tuple for exactly its bytes."""
    if _CROWDED.search(text):
        return [(p,) for p in _CUT.split(text)]
    first, *rest = text.split(b" ")
    return [(first,), *rest]


def piece_bytes(piece: Piece) -> bytes:
    return piece[0] if isinstance(piece, tuple) else b" " + piece


def segments(texts: Iterable[bytes], limit: int = RUN_BYTES,
             cut_at: re.Pattern = _LONG_CUT) -> Iterator[tuple[int, bytes]]:
    """(number of the text, part of it): texts over ``limit`` bytes are cut at a match of ``cut_at``, which is left out."""
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > limit and (cut := cut_at.search(text, at + limit)):
            yield i, text[at:cut.start()]
            at = cut.end()
        yield i, text[at:] if at else text


class _Column:
    """Numbers that keep being appended."""

    def __init__(self, dtype):
        self.room, self.used = np.empty(1024, dtype), 0

    def append(self, more: np.ndarray) -> None:
        end = self.used + len(more)
        if end > len(self.room):
            self.room = np.concatenate((self.room[:self.used], np.empty(end, self.room.dtype)))
        self.room[self.used:end] = more
        self.used = end


class PieceStore:
    """Ids of the distinct pieces seen so far, at most ``bound`` of them plus those of one run."""

    dtype = np.uint32

    def __init__(self, encode: Callable[[list[Piece]], Iterable[Sequence[int]]], bound: int = 1_500_000):
        self.encode, self.bound = encode, bound
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[Piece, int] = {}
        self._ids, self._starts, self._lengths = _Column(self.dtype), _Column(np.int64), _Column(np.int64)

    @property
    def lengths(self) -> np.ndarray:
        """Number of ids, by slot."""
        return self._lengths.room

    def _encode_new(self, new: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these pieces, one after the other, and how many each piece has."""
        encoded = list(self.encode(new))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), self.dtype, lengths.sum()), lengths

    def look_up(self, pieces: list[Piece]) -> np.ndarray:
        """The slot of each piece; slots hold until the next call."""
        slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(slots < 0).tolist()
        if not missing:
            return slots
        new = list({pieces[i] for i in missing})
        if self.slots and len(self.slots) + len(new) > self.bound:
            self._clear()
            return self.look_up(pieces)
        ids, lengths = self._encode_new(new)
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
        self._starts.append(self._ids.used + starts_of(lengths))
        self._lengths.append(lengths)
        self._ids.append(ids)
        slots[missing] = [self.slots[pieces[i]] for i in missing]
        return slots

    def ids_of(self, slots: np.ndarray) -> np.ndarray:
        """The ids of these slots, one after the other."""
        lengths = self.lengths[slots]
        shift = self._starts.room[slots] - starts_of(lengths)
        return self._ids.room[np.repeat(shift, lengths) + np.arange(lengths.sum())]


_KEPT: dict[tuple, object] = {}


def kept_by_worker(make: Callable, path: str):
    """``make(path)``, kept by the worker for later tasks until another vocabulary is asked for.

    A worker serves one job after another, so it holds the pieces of one vocabulary at a time.
    """
    key = (make.__module__, make.__qualname__, path)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(path)
    return _KEPT[key]


def drop_kept() -> None:
    """Free what the worker keeps; for functions without a vocabulary that follow one with it on the same worker."""
    _KEPT.clear()


def encoded_runs(texts: list[bytes], store: PieceStore, pieces: Callable[[bytes], list[Piece]] = spaced_pieces,
                 cut_at: re.Pattern = _LONG_CUT, limit: int = RUN_BYTES,
                 whole: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of about ``limit`` bytes: the text number and the slot of every piece, in order.

    Texts over the limit are divided unless ``whole`` is set.
    """
    owners: list[int] = []
    counts: list[int] = []
    run: list[Piece] = []
    held = 0
    for i, part in enumerate(texts) if whole else segments(texts, limit, cut_at):
        if run and held + len(part) > limit:
            yield np.repeat(owners, counts), store.look_up(run)
            owners, counts, run, held = [], [], [], 0
        own = pieces(part)
        owners.append(i)
        counts.append(len(own))
        run += own
        held += len(part)
    if run:
        yield np.repeat(owners, counts), store.look_up(run)
