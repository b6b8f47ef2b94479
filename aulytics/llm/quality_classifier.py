"""Quality scores by a vote of the most similar labelled documents in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.quality_rules import CHAR_CLASS, N_CLASSES
from aulytics.llm.text import TextSlice, slices

#: Labelled documents that vote; a bounded sample, the same for every run.
MAX_LABELLED = 4000
DIMENSIONS = 24
NEIGHBOURS = 25
#: Similarities are raised to this power, so that close neighbours count most.
SHARPNESS = 8
THRESHOLD = 0.3

#: Terms: runs of three character classes, and two about words that repeat the one before.
N_TERMS = N_CLASSES**3 + 2


def term_counts(part: TextSlice) -> np.ndarray:
    """How often each term stands in each whole document."""
    n = len(part)
    char = (part.data & 0xC0) != 0x80
    owner = np.repeat(np.arange(n), np.diff(part.offsets))[char]
    kind = CHAR_CLASS[part.data[char]]
    inside = owner[2:] == owner[:-2]
    code = ((kind[:-2] * N_CLASSES + kind[1:-1]) * N_CLASSES + kind[2:])[inside]
    counts = np.bincount(owner[2:][inside] * N_TERMS + code, minlength=n * N_TERMS).reshape(n, N_TERMS)
    start, end, doc = part.words()
    hashes = part.span_hash(part.prefix_hash(lower=True), start, end)
    again = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    counts[:, -2] = np.bincount(doc[1:][again], minlength=n)
    counts[:, -1] = np.bincount(doc, minlength=n) - counts[:, -2]
    return counts


@dataclass
class SemanticVoter:
    """Term weights, latent axes and the labelled documents' vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _scaled(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> SemanticVoter:
        """Weight terms by how few documents have them and keep the strongest latent axes."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
        scaled = cls._scaled(counts) * weights
        _, _, axes = np.linalg.svd(scaled, full_matrices=False)
        model = cls(weights, axes[:DIMENSIONS].T.copy(), np.zeros((0, 0)), labels.astype(float))
        model.vectors = model.embed(counts)
        return model

    def embed(self, counts: np.ndarray) -> np.ndarray:
        latent = (self._scaled(counts) * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray, block: int = 1024) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine similarity."""
        k = min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(counts))
        for a in range(0, len(counts), block):
            near = self.embed(counts[a : a + block]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(near, best, 1), 1e-6, 1) ** SHARPNESS
            out[a : a + block] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents whose labels are never learnt."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def fit_voter(docs: DataFrame, labels: DataFrame) -> SemanticVoter:
    """Fit on up to ``MAX_LABELLED`` labelled documents outside the held-out fifth, chosen by a hash of their id."""
    learn = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(learn), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                counts = term_counts(part).astype(np.int32)
                ends = np.arange(len(part) + 1, dtype=np.int32) * N_TERMS
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(part.first, len(part)) for c in ("doc_id", "quality")),
                                                  pa.ListArray.from_arrays(ends, counts.ravel())], ["doc_id", "quality", "counts"])

    found = rows.mapInArrow(run, "doc_id long, quality int, counts array<int>").toArrow().sort_by("doc_id")
    if not found.num_rows:
        raise ValueError("no labelled documents to learn from")
    counts = found["counts"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
    return SemanticVoter.fit(counts.astype(float), found["quality"].to_numpy())


def score_documents(docs: DataFrame, voter: SemanticVoter) -> DataFrame:
    """Score every whole text; a null or empty text has no terms and gets the labelled documents' plain vote."""
    shared = docs.sparkSession.sparkContext.broadcast(voter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(shared.value.score(term_counts(part).astype(float)))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table, learnt from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, fit_voter(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
