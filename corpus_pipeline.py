"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes the documents that the one before has kept and returns those it keeps,
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.joins import join_narrow
from relkit.llm.mixing import mixed_documents
from relkit.llm.packing import pack_documents
from relkit.llm.perplexity import judge_quality
from relkit.llm.personal_data import mask_personal_data
from relkit.llm.queries import with_trust
from relkit.llm.similarity import link_similar
from relkit.sources.storage import fresh_dir
from relkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    judged = judge_quality(with_trust(docs, read_table(spark, base_dir, "labels")))
    return join_narrow(docs, judged.where("NOT keep").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = link_similar(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return join_narrow(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the text by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat, cut and order documents so that sources come in their target shares."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_distinct),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder first."""
    docs, folder = read_table(spark, base_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
