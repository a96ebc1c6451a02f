"""Token ids of a corpus as flat binary files that training jobs map into memory.

A corpus is a folder of parts in ascending doc_id order.  ``part-00000.bin``
holds the ids as little-endian unsigned integers, 16 bits wide if the vocabulary
allows and else 32, and nothing else; ``part-00000.idx`` holds one (doc_id,
offset) pair of signed 64-bit integers for each document.  Offsets count ids
from the start of the part.  A part's base, the number of ids in all parts before it, comes from
prefix sums over the parts, so documents have places in the whole corpus
although every part is written on its own.

Files appear under their names only when complete, and a repeated task writes
the same bytes again, so lost executors and second attempts do no harm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.pieces import VISIBLE_START, kept_by_worker, segments
from funnelkit.llm.text import tokenizer_path, utf8
from funnelkit.operators.storage import new_run_dir
from funnelkit.sources.tables import source_scan

#: Marks a missing doc_id in the index.
NO_ID = -(1 << 63)
#: Bytes of text whose pieces are looked up together.
RUN_BYTES = 8 << 20
#: Bytes of distinct pieces that a worker keeps from run to run.
KEPT_BYTES = 32 << 20
#: New pieces encoded in one text, and texts encoded at a time.
TOGETHER = 256
_SPACED = re.compile(b" " + VISIBLE_START.pattern)
#: A letter and a punctuation mark behind it.
_WORD_END = re.compile(r"[A-Za-z][!\"),.:;?]")
_VISIBLE, _LETTER, _MARK = (np.array([re.match(p, bytes([b])) is not None for b in range(256)])
                            for p in (VISIBLE_START, rb"[A-Za-z]", rb"[!\"),.:;?]"))


class _Ids:
    """Ids of the distinct pieces of text seen so far.

    A piece begins at each space that a visible character follows.  If no token of the vocabulary holds a letter with a
    punctuation mark behind it, one begins at such marks too, so a word is the same piece whatever follows it.

    Pieces and their ids are Arrow columns: only the distinct pieces of a run are looked up, all at once, which takes a
    fraction of the time of one look-up for each piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.size = self.model.get_vocab_size()
        # Each character of a byte-level token stands for one byte.
        self.widths = np.zeros(self.size, np.int64)
        tokens = self.model.get_vocab()
        for token, i in tokens.items():
            self.widths[i] = len(token)
        self.marks_apart = not any(map(_WORD_END.search, tokens))
        self._clear()

    def _clear(self) -> None:
        self.pieces, self.ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these texts, one after the other, and how many each text has."""
        ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for a in range(0, len(texts), TOGETHER):  # the library's results take many times the room of the ids
            some = [t.decode() for t in texts[a:a + TOGETHER]]
            found = [e.ids for e in self.model.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[-1].sum()))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that begin with a space, encoded side by side in longer texts, which costs less than one by one."""
        ids, _ = self._encode([b"".join(pieces[a:a + TOGETHER]) for a in range(0, len(pieces), TOGETHER)])
        ends, piece_ends = np.cumsum(self.widths[ids]), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        if not len(ids) or ends[-1] != piece_ends[-1]:  # a vocabulary that alters texts
            return self._encode(pieces)
        return ids, np.bincount(np.searchsorted(piece_ends, ends), minlength=len(pieces))

    def _ids_of_new(self, new: list[bytes]) -> pa.ListArray:
        spaced = np.fromiter((_SPACED.match(p) is not None for p in new), bool, len(new))
        (ids, lengths), (more, more_lengths) = (encode([new[i] for i in np.flatnonzero(which).tolist()])
                                                for encode, which in ((self._encode_joined, spaced), (self._encode, ~spaced)))
        offsets = np.cumsum(np.concatenate(([0], lengths, more_lengths)))
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate((ids, more)))
        return lists.take(pa.array(np.argsort(np.argsort(~spaced, kind="stable"))))  # back in the order of ``new``

    def encode(self, text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several documents' joined text, and how many ids stand before each document's end, given in bytes."""
        if self.pieces.nbytes > KEPT_BYTES:
            self._clear()
        data = np.frombuffer(text, np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[ends - 1] = False  # the visible character belongs to the next document
        if self.marks_apart:
            cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[ends] = cut[[0, -1]] = True
        cuts = np.flatnonzero(cut)
        run = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)])
        found = run.dictionary_encode()
        slots = pc.index_in(found.dictionary, value_set=self.pieces).fill_null(-1).to_numpy()
        unseen = slots < 0
        slots = np.where(unseen, len(self.pieces) + np.cumsum(unseen) - 1, slots)
        new = found.dictionary.filter(pa.array(unseen))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids = pa.concat_arrays([self.ids, self._ids_of_new(new.to_pylist())])
        lists = self.ids.take(pa.array(slots)).take(found.indices)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[np.searchsorted(cuts, ends)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """(joined text, where documents end in it, their doc_ids) of about ``RUN_BYTES``; a longer text ends in a later run."""
    parts, ends, doc_ids, held = [], [], [], 0

    def joined() -> tuple[bytes, np.ndarray, np.ndarray]:
        return b"".join(parts), np.array(ends, np.int64), np.array(doc_ids, np.int64)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_pylist(), utf8(batch["text"])):
            for _, part in segments([text], RUN_BYTES):
                if held and held + len(part) > RUN_BYTES:
                    yield joined()
                    parts, ends, doc_ids, held = [], [], [], 0
                parts.append(part)
                held += len(part)
            ends.append(held)
            doc_ids.append(doc_id)
    yield joined()


def _write_part(vocabulary: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = kept_by_worker(_Ids, vocabulary)
        width = np.dtype("<u2") if max(store.size, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        task = TaskContext.get()
        files, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{task.partitionId():05d}"
        draft = f"{name}.{task.taskAttemptId()}"
        docs = used = start = 0
        with files.open_output_stream(f"{draft}.bin") as ids_out, files.open_output_stream(f"{draft}.idx") as index_out:
            for text, text_ends, doc_ids in _runs(batches):
                ids, ends = store.encode(text, text_ends)
                ids_out.write(np.insert(ids.astype(width), ends, end_id).tobytes())
                starts = np.concatenate(([start], used + ends + np.arange(1, len(ends) + 1)))
                index_out.write(np.stack((doc_ids, starts[:-1]), axis=1).astype("<i8").tobytes())
                docs, used, start = docs + len(ends), used + len(ids) + len(ends), int(starts[-1])
        for kind in ("bin", "idx"):
            files.move(f"{draft}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [name.rpartition("/")[2]], "docs": [docs], "ids": [used], "width": [width.itemsize]})
    return write


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> list[tuple[str, int, int, int, int]]:
    """Write the documents' ids to ``folder`` and return (part, base, documents, ids, bytes of an id) by part.

    ``folder`` is a URI that all executors can write to.  Every document ends
    with ``end_id``, null and empty texts too.  Documents without a doc_id come
    first.  The list has a line for each part, not for documents.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    parts = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(_write_part(vocabulary, end_id, folder), "part string, docs long, ids long, width long").collect())
    parts.sort(key=lambda p: int(p.part.removeprefix("part-")))
    bases = accumulate((p.ids for p in parts), initial=0)
    return [(p.part, base, p.docs, p.ids, p.width) for p, base in zip(parts, bases)]


def _read_part(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)

        def opened(name: str):
            local = isinstance(files, fs.LocalFileSystem)
            return pa.memory_map(f"{root}/{name}") if local else files.open_input_file(f"{root}/{name}")

        for part in (p for batch in batches for p in batch.to_pylist()):
            with opened(part["part"] + ".idx") as index, opened(part["part"] + ".bin") as ids:
                for first in range(0, part["docs"], 4096):
                    n = min(4096, part["docs"] - first)
                    more = first + n < part["docs"]
                    index.seek(16 * first)
                    pairs = np.frombuffer(index.read(16 * (n + more)), "<i8").reshape(-1, 2)
                    ends = np.append(pairs[1:, 1], [] if more else [part["ids"]]).astype(np.int64)
                    rows = []
                    for start, end in zip(pairs[:n, 1].tolist(), ends.tolist()):
                        ids.seek(start * part["width"])
                        own = np.frombuffer(ids.read_buffer((end - start) * part["width"]), f"<u{part['width']}")
                        rows.append(zlib.crc32(own.astype("<u4").tobytes()))
                    doc_ids = pa.array(pairs[:n, 0], mask=pairs[:n, 0] == NO_ID)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(part["base"] + pairs[:n, 1]), pa.array(ends - pairs[:n, 1]), pa.array(rows, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[str, int, int, int, int]]) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from the files themselves.

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    listed = spark.createDataFrame(parts, "part string, base long, docs long, ids long, width long")
    return (listed.repartition(max(len(parts), 1), F.col("part"))
            .mapInArrow(_read_part(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids as binary files in the shared work folder and return what the files hold."""
    folder = new_run_dir(spark, "token_files")
    docs = source_scan(spark, tables_dir, "documents")
    folder = folder if ":/" in folder else f"file://{folder}"
    return read_token_files(spark, folder, write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), 2, folder))
