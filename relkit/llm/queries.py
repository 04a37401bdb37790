"""The corpus jobs: each reads its whole table from ``base_dir`` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.fingerprints import add_fingerprint, likeness, with_next
from relkit.llm.joins import join_narrow
from relkit.llm.language import identify_languages
from relkit.llm.lexical_search import rank_documents
from relkit.llm.main_text import extract_main_text
from relkit.llm.mixing import mix_sources
from relkit.llm.packing import pack_documents
from relkit.llm.perplexity import judge_quality
from relkit.llm.personal_data import BASE_KINDS, find_personal_data
from relkit.llm.repeats import remove_repeats
from relkit.llm.similarity import link_similar
from relkit.llm.url_filter import judge_urls
from relkit.llm.vector_search import top_inner_products
from relkit.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a digest of the basic kinds."""
    found = find_personal_data(read_table(spark, base_dir, "documents")).select("doc_id", "pii_spans")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("pii_spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted, and where
    in training it is first read."""
    mix = mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mix.groupBy("doc_id").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum("taken").alias("taken"),
        F.min("position").alias("first_position"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which page URLs to keep, and the rule that decided."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "term_weight")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    out = identify_languages(docs, ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is another text.

    The quarter comes from the start of the next document. ``near_edited`` and
    ``near_next`` tell how alike the fingerprints of a changed copy and of two unrelated
    neighbours are."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(add_fingerprint(docs, "text", "marks"), "doc_id", ["text", "marks"], F.octet_length("text"))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter))
    docs = add_fingerprint(docs.withColumn("edited", edited), "edited", "edited_marks")
    printed = lambda marks: F.array_join(F.transform(marks, lambda m: F.concat_ws(":", F.lower(F.hex(m["hash"])), m["position"].cast("string"))), " ")
    return docs.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printed("marks").alias("fingerprint"),
        printed("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer)


def with_trust(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark the documents that people have labelled good and not toxic as ``trusted``."""
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("trusted")).distinct()
    return join_narrow(docs.drop("trusted"), good, "doc_id", "left")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays."""
    return judge_quality(with_trust(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their four-word shingles."""
    return link_similar(read_table(spark, base_dir, "documents"), gram=4, percent=85)


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents whose words match each benchmark item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
