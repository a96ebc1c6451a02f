"""Language of each text by comparing rank orders of character n-grams.

A language's profile is the list of its most frequent n-grams, one to three
code points long, counted over every labelled text.  A text gets the same kind
of list, and its distance to a profile adds up how far each n-gram is out of
place there; one that the profile lacks counts as the profile's full length.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.pieces import drop_kept
from funnelkit.llm.text import runs, utf8
from funnelkit.sources.tables import source_scan

UNKNOWN = "und"
#: N-grams in a profile.
PROFILE = 400


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.int64)


def ngrams(text: bytes) -> np.ndarray:
    """Codes of the n-grams of a text's words, in lower case; a word begins and ends with a 0."""
    points = _letters()[np.frombuffer(text.decode().lower().encode("utf-32-le"), np.uint32)]
    points = np.concatenate(([0], points, [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    pairs = points[:-1] | points[1:] << 21
    triples = pairs[:-1] | points[2:] << 42
    return np.concatenate((points[points > 0], pairs, triples))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    drop_kept()
    for batch in batches:
        langs = batch["lang"].to_pylist()
        texts = utf8(batch["text"])
        at = 0
        for run in runs(texts):
            by_lang = defaultdict(list)
            for lang, text in zip(langs[at:at + len(run)], run):
                if text:
                    by_lang[lang].append(ngrams(text))
            at += len(run)
            for lang, parts in by_lang.items():
                codes, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)],
                                                 ["lang", "ngram", "n"])


def language_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``docs``, ties by code; rows without ``lang`` don't count.

    A few hundred numbers for each language reach the driver, however many texts there are.
    """
    counted = (docs.where("lang is not null").select("lang", "text").mapInArrow(_counts, "lang string, ngram long, n long")
               .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")).alias("rank")
    top = counted.select("lang", "ngram", rank).where(F.col("rank") <= size).collect()
    profiles = defaultdict(list)
    for row in sorted(top):
        profiles[row.lang].append((row.rank, row.ngram))
    return {lang: [code for _, code in sorted(ranked)] for lang, ranked in sorted(profiles.items())}


def predict_language(text: Column | str, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """(lang_pred, score) of each text: the nearest profile, and 1 less the share of the greatest distance.

    Equal distances go to the language first in code-point order.  A null text
    or one without a letter is ``und`` with score 0, as is every text when
    there are no profiles.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([c for codes in profiles.values() for c in codes] or [0], np.int64))
    places = np.full((len(langs), len(known)), -1)
    for k, lang in enumerate(langs):
        places[k, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(one: bytes) -> tuple[str, float]:
        codes = ngrams(one) if one and langs else ()
        if len(codes) < 2:
            return UNKNOWN, 0.0
        codes, n = np.unique(codes, return_counts=True)
        if not codes[-1]:
            return UNKNOWN, 0.0
        if len(codes) > size:  # the size-th count and all above it, then ties by code
            least = np.partition(n, -size)[-size]
            codes, n = codes[n >= least], n[n >= least]
        codes = codes[np.argsort(-n, kind="stable")][:size]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        own = np.where(known[at] == codes, places[:, at], -1)
        far = np.where(own < 0, size, np.abs(own - np.arange(len(codes)))).sum(axis=1)
        best = int(np.argmin(far))
        return langs[best], 1 - far[best] / (size * len(codes))

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        drop_kept()
        found = [nearest(one) for one in utf8(column)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                                          ["lang_pred", "score"])
    return predict(text)


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents that profiles must not learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_known_language(docs: DataFrame, least_score: float = 0.2) -> DataFrame:
    """The documents whose text reads as one of the languages labelled in ``docs``.

    Texts without a letter go, and so do texts nearer to noise than ``least_score`` allows.
    """
    language = predict_language("text", language_profiles(docs.where(~held_out("doc_id"))))
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), language.alias("_language"))
    return judged.where((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= least_score)).select("_doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = source_scan(spark, tables_dir, "documents")
    profiles = language_profiles(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), predict_language("text", profiles).alias("_language"))
            .select("doc_id", "held_out", "_language.*"))
