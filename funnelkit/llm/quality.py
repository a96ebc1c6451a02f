"""Quality rules for texts, among them how well a public tokenizer copes with them.

Natural texts of one language cost a tokenizer about as many tokens for their
length, need about as little byte fallback and spread over many tokens.
Repetition, noise and broken encodings don't.  How far a tokenizer suits a
language differs, so the bands come from the corpus: they reach three times the
distance between the quartiles beyond the quartiles of the language's texts, and
a text outside a band is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.pieces import PieceStore, encoded_runs, kept_by_worker
from funnelkit.llm.text import sums_by_run, tokenizer_path, utf8
from funnelkit.operators.storage import checkpointed
from funnelkit.sources.tables import source_scan

WHITE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
#: Bands reach so many times the distance between the quartiles beyond them.
REACH = 3
#: They reach at least so far, as texts may be all but equal: characters per token, share of
#: byte-fallback tokens, entropy of the tokens in bits.
LEAST_REACH = (0.1, 0.1, 0.5)
#: Texts that a language needs for bands of its own.
LEAST_TEXTS = 10

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_fallback")


def _store(path: str) -> tuple[PieceStore, np.ndarray]:
    """Ids of words, and which ids stand for single bytes."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    single = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.get_piece_size())])
    return PieceStore(lambda new: model.encode([p.decode() for p in new], num_threads=1)), single


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def _repeated(owners: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """By text, the words inside three-word windows that the text holds twice or more."""
    found = np.zeros(len(words), bool)
    if len(words) > 2:
        # Numbered pairs leave room for the third word, however many different words a text has.
        pairs = np.unique(words[:-1] << 32 | words[1:], return_inverse=True)[1]
        windows = pairs[:-1] << 32 | words[2:]
        inside = np.flatnonzero(owners[:-2] == owners[2:])
        inside = inside[np.argsort(windows[inside], kind="stable")]  # equal windows of a text end up side by side
        same = (windows[inside[1:]] == windows[inside[:-1]]) & (owners[inside[1:]] == owners[inside[:-1]])
        for at in (inside[1:][same], inside[:-1][same]):
            for k in range(3):
                found[at + k] = True
    return np.bincount(owners, found, n)


def _entropy(owners: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """By text, the entropy of its tokens in bits."""
    keys, counts = np.unique(owners << 32 | ids, return_counts=True)
    total = np.maximum(np.bincount(owners, minlength=n), 1)
    return np.log2(total) - np.bincount(keys >> 32, counts * np.log2(counts), n) / total


def measure_text(text: Column | str, vocabulary: str) -> Column:
    """Counts of words, symbols and repetition in each text, and its tokens' number, byte fallback and entropy.

    Everything is 0 for a null text or one without words.
    """
    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES) + ", entropy double")
    def measure(column: pa.Array) -> pa.Array:
        texts, (store, single) = utf8(column), kept_by_worker(_store, vocabulary)
        n = len(texts)
        out = {m: np.zeros(n, np.int64) for m in MEASURES} | {"entropy": np.zeros(n)}
        # Windows and entropies need a text's words together, so no text is divided.
        for owners, slots in encoded_runs(texts, store, bytes.split, whole=True):
            if not len(slots):
                continue
            low, span = owners[0], owners[-1] - owners[0] + 1
            own, at = owners - low, slice(low, low + span)
            ids, lengths = store.ids_of(slots), store.lengths[slots]
            out["n_words"][at] = np.bincount(own, minlength=span)
            out["n_repeat_words"][at] = _repeated(own, slots, span)
            out["n_tokens"][at] = np.bincount(own, lengths, span)
            out["n_fallback"][at] = np.bincount(own, sums_by_run(single[ids], lengths), span)
            out["entropy"][at] = _entropy(np.repeat(own, lengths), ids.astype(np.int64), span)
        out["word_chars"][:] = [len(t.translate(None, WHITE + CONTINUATION)) for t in texts]
        out["n_symbols"][:] = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
        out["n_dup_lines"][:] = [_duplicate_lines(t) for t in texts]
        return pa.StructArray.from_arrays([pa.array(x) for x in out.values()], list(out))
    return measure(text)


def _traits(measures: Column) -> list[Column]:
    """Characters per token, share of byte-fallback tokens, and entropy."""
    tokens = F.greatest(measures["n_tokens"], F.lit(1))
    return [measures["word_chars"] / tokens, measures["n_fallback"] / tokens, measures["entropy"]]


def language_bands(texts: DataFrame) -> dict[str | None, list[tuple[float, float]]]:
    """Least and greatest value of each trait by language, from the measures ``m`` and ``lang`` of texts.

    Languages with fewer than ``LEAST_TEXTS`` texts have none.  Texts without a
    language only count if no language has bands; they then are one, ``None``.
    """
    # Counted by thousandths first, so no task holds a value for each text, and the quartiles are exact.
    values = texts.select("lang", F.posexplode(F.array(*[F.round(t, 3) for t in _traits(F.col("m"))])).alias("trait", "value"))
    quartiles = (values.groupBy("lang", "trait", "value").agg(F.count("*").alias("n")).groupBy("lang", "trait")
                 .agg(F.sum("n").alias("n"), F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q"))
                 .where(F.col("n") >= LEAST_TEXTS).collect())
    bands: dict[str | None, list[tuple[float, float]]] = {}
    for lang, trait, _, (low, high) in sorted(quartiles, key=lambda row: row.trait):
        reach = max(REACH * (high - low), LEAST_REACH[trait])
        bands.setdefault(lang, []).append((low - reach, high + reach))
    return {lang: band for lang, band in bands.items() if lang is not None} or bands


def within_bands(measures: Column, lang: Column, bands: dict[str | None, list[tuple[float, float]]]) -> Column:
    """True if a text's tokens lie within the bands of its language; false for a text without words.

    A text whose language has no bands must lie within those of some language.
    Without any bands there is nothing to compare with, and every text with words passes.
    """
    chars, fallback, entropy = _traits(measures)

    def within(band: list[tuple[float, float]]) -> Column:
        # Little byte fallback and a high entropy are no faults.
        return chars.between(*band[0]) & (fallback <= band[1][1]) & (entropy >= band[2][0])

    fits = reduce(or_, map(within, bands.values()), F.lit(not bands))
    for name, band in bands.items():
        if name is not None:
            fits = F.when(lang == name, within(band)).otherwise(fits)
    return (measures["n_tokens"] > 0) & fits


def judge_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, m, base_failed, kept): each text's measures, whether it breaks a basic rule, and whether it is kept.

    The bands come from the texts that keep the basic rules: 50 words or more,
    and at most half of them in repeated windows.
    """
    # Kept, as the bands need every text's measures before the first text can be judged.
    measured = checkpointed(docs.select("doc_id", "lang", measure_text("text", vocabulary).alias("m")))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    bands = language_bands(measured.where(~failed))
    return measured.select("doc_id", "m", failed.alias("base_failed"), (~failed & within_bands(F.col("m"), F.col("lang"), bands)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it breaks a basic rule, and whether it is kept."""
    docs = source_scan(spark, tables_dir, "documents")
    return (judge_texts(docs, tokenizer_path("piece_bpe_32k.model"))
            .select("doc_id", *[f"m.{c}" for c in MEASURES[:5]], "base_failed", "kept", "m.n_tokens", "m.n_fallback", "m.entropy"))
