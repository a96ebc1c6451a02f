"""Texts as bytes inside Arrow functions, in runs of bounded size.

Words are separated by the six ASCII white-space characters, which is what
``bytes.split`` cuts at.  Functions work through the texts of an Arrow batch in
runs of about ``RUN_BYTES``, so the word lists that exist at one time stay small
whatever the batch holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20


def utf8(column: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def runs(texts: list[bytes], limit: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``limit`` bytes together; a longer text is a run of its own."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text) > limit:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining stretches begins."""
    return np.cumsum(lengths) - lengths


def sums_by_run(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of several adjoining stretches of ``values``; 0 for an empty one."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
