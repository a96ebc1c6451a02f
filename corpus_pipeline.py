"""Turns raw documents into token ids for training a language model.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage as a table in the session's shared work folder and reads it back, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import byte_bpe, language_id, mixing, secrets, simhash
from funnelkit.llm.text import tokenizer_path
from funnelkit.operators.storage import new_run_dir
from funnelkit.sources.tables import source_scan


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that read as none of the corpus's languages."""
    return language_id.in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=3, max_bits=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters anew."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids and check that they decode to the same text."""
    return byte_bpe.encoded_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one gives."""
    docs = source_scan(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
