"""Language identification with error-correcting output codes.

Every language gets a codeword; one binary classifier over hashed byte n-grams predicts
each bit, and the codeword with the least weighted loss wins, even if some bits are wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.llm.buffers import LOWER, chunks

FEATURES = 4096
SAMPLE_DOCS = 2000
AMBIGUOUS_BELOW = 0.1
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of hashed byte trigram and bigram counts, in blocks of whole texts.

    ASCII letters are lower-cased, other ASCII characters count as spaces."""
    for _, data, ends in chunks(column, most_texts=512):
        data = _LETTERS[data].astype(np.uint32)
        n = len(ends) - 1
        counts = np.zeros(n * FEATURES)
        for width in (2, 3):
            code = np.zeros(max(len(data) - width + 1, 0), dtype=np.uint32)
            for i in range(width):
                code = code * np.uint32(257) + data[i : i + len(code)]
            code = (code * np.uint32(2654435761)) >> np.uint32(20)
            text = np.repeat(np.arange(n), np.diff(ends))[: len(code)]
            inside = np.ones(len(code), dtype=bool)
            for i in range(1, width):
                last = ends[1:] - i
                inside[last[(last >= 0) & (last < len(code))]] = False
            counts += np.bincount((text * FEATURES + code)[inside], minlength=n * FEATURES)
        block = np.sqrt(counts).reshape(n, FEATURES)
        yield (block / np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 for each class, any two rows far apart.

    Of 200 fixed random codes the one with the largest least distance is taken."""
    bits = 7 + 4 * int(np.ceil(np.log2(max(classes, 2))))
    best, score = None, -1
    for seed in range(200):
        code = np.random.default_rng(seed).choice([-1.0, 1.0], size=(classes, bits))
        apart = (bits - code @ code.T) / 2 + np.eye(classes) * bits
        if apart.min() > score:
            best, score = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Weights of the bits' classifiers, the codewords, and how far each bit is trusted."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's index and a score from 0 (two as near) to 1."""
        if len(self.languages) == 1:
            return np.zeros(len(features), dtype=int), np.ones(len(features))
        bits = features @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-bits[:, None, :] * self.code[None]) @ self.trust
        order = np.argsort(loss, axis=1, kind="stable")
        first, second = (np.take_along_axis(loss, order[:, i : i + 1], 1)[:, 0] for i in (0, 1))
        return order[:, 0], (second - first) / (second + first)


def sample_texts(labelled: DataFrame, sample_docs: int) -> DataFrame:
    """Up to ``sample_docs`` distinct texts (``lang``, ``text``), as many of each language.

    Those with the smallest hashes are taken, first in each of 64 parts of a language and
    then of these, so a large language is no single task's work."""
    marked = labelled.select("lang", "text", F.xxhash64("text").alias("mark"))
    languages = labelled.select("lang").distinct().count()
    share = max(sample_docs // max(languages, 1), 1)
    marks = marked.select("lang", "mark").distinct()
    for groups in (["lang", F.pmod("mark", F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("mark"))
        marks = marks.withColumn("place", place).where(F.col("place") <= share).drop("place")
    picked = marked.join(F.broadcast(marks), ["lang", "mark"])
    return picked.groupBy("lang", "mark").agg(F.first("text").alias("text")).select("lang", "text")


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from the text and lang of the given rows; None if no row has both.

    The classifiers are fitted on about ``sample_docs`` distinct texts, shared evenly by the
    languages and picked by a hash of the text, so a rerun learns the same."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for block in ngram_features(batch.column("text")) for v in block]
            yield pa.record_batch([batch.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"])

    sample = sample_texts(labelled, sample_docs).mapInArrow(featurize, "lang string, vector binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "vector"])
    languages = sorted(sample["lang"].unique())
    x = np.stack([np.frombuffer(v, dtype=np.float32) for v in sample["vector"]]).astype(np.float64)
    x = np.hstack([x, np.ones((len(x), 1))])
    code = codewords(len(languages))
    y = code[[languages.index(lang) for lang in sample["lang"]]]
    # Least squares with a small penalty, solved over rows as there are fewer than features.
    weights = x.T @ np.linalg.solve(x @ x.T + 0.1 * np.eye(len(x)), y)
    trust = ((x @ weights) * y > 0).mean(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.sum())


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to rows with a ``text``.

    The model is fitted on the rows where ``learn_from`` holds and lang is known, and
    only a row's text decides its prediction. Texts that are null or have no letter get
    ``und`` with score 0; so does everything if there is nothing to learn from."""
    model = fit_languages(docs.where(learn_from))
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    schema = docs.select(*others).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for block in ngram_features(batch.column("text")) if model else ():
                best, score = model.predict(block)
                names += [model.languages[i] for i in best]
                scores += score.tolist()
            if not model:
                names, scores = ["und"] * batch.num_rows, [0.0] * batch.num_rows
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, [*batch.schema.names, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.select(*others)
        .mapInArrow(predict, schema)
        .withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise("und"))
        .withColumn("score", F.when(letters, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).otherwise(0.0))
        .withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW)
    )
