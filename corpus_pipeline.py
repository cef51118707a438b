"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  Its result is written as
Parquet below ``spark.checkpoint.dir`` and read again, so a lost executor never sends the
work back further than one stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from piste.llm import exact_copies, line_quality, near_copies, packing, repeated_passages
from piste.llm.text import documents
from piste.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look bad, as learned from the folder's labels."""
    return line_quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~line_quality.held_out())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents that differ in white space only."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return repeated_passages.drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("line quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
