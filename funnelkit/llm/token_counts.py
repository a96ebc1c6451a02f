"""How many tokens each text has, for budgets and for splitting work evenly.

The counts equal those of the vocabulary's own library for the whole text,
without added tokens.  Arrow functions return lengths only; ids never leave the
worker.  Runs of work are balanced by bytes and long texts are cut where the
tokenizer cuts anyway, so memory does not depend on the longest text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.pieces import PieceStore, encoded_runs, kept_by_worker, piece_bytes
from funnelkit.llm.text import tokenizer_path, utf8
from funnelkit.sources.tables import source_scan

#: A space between two visible characters: sentence pieces never reach across it.
_WORD_GAP = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def _store(path: str) -> PieceStore:
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return PieceStore(lambda new: model.encode([p.decode() for p in new], num_threads=1))
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def encode(new):
        texts = [piece_bytes(p).decode() for p in new]
        return [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    return PieceStore(encode)


def count_tokens(text: Column | str, vocabulary: str) -> Column:
    """Tokens of ``text`` under the vocabulary file (.json or .model); 0 for a null or empty text."""
    how = {"pieces": _WORD_GAP.split, "cut_at": _WORD_GAP} if vocabulary.endswith(".model") else {}

    @F.arrow_udf("long")
    def lengths(column: pa.Array) -> pa.Array:
        texts, store = utf8(column), kept_by_worker(_store, vocabulary)
        counts = np.zeros(len(texts), np.int64)
        for owners, slots in encoded_runs(texts, store, **how):
            counts += np.bincount(owners, store.lengths[slots], len(texts)).astype(np.int64)
        return pa.array(counts)

    return lengths(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = source_scan(spark, tables_dir, "documents")
    n_tokens = count_tokens("text", tokenizer_path("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 2048))
