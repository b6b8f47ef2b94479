"""Whitened embeddings from an exact covariance, counted on bit planes.

Every entry becomes a whole number on a fixed grid.  Each dimension is shifted
to start at zero and cut into bit planes, whose rows are packed into 64-bit
words.  The cross-product of two dimensions is then a weighted sum of counts of
common bits, so it is exact for any number of rows and the same in any order.
Only the covariance, which has as many entries as pairs of dimensions, reaches
the driver; vectors never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.session import cut_lineage

#: Steps of the grid per unit, and what is added so that usual entries are positive.
GRID, OFFSET = 64, 1_000_000
#: Entries of this size or more count as not finite; embeddings stay far below.
LARGEST = 2.0**20
COMPONENTS = 32
#: Entries that a task holds as whole numbers at once.
BLOCK_ENTRIES = 1 << 21
#: Weights of bit planes from this one on are added up apart, so that no sum leaves 64 bits.
HIGH_BIT = 14


def _on_grid(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole numbers of the usable vectors of a list column, in blocks."""
    length = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(length) - length
    entries = pc.fill_null(column.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(length == size)
    step = max(64, BLOCK_ENTRIES // size)
    for first in range(0, len(rows), step):
        chosen = rows[first : first + step]
        block = entries[start[chosen][:, None] + np.arange(size)]
        fine = (np.abs(block) < LARGEST).all(axis=1)
        yield chosen[fine], np.floor(GRID * block[fine]).astype(np.int64) + OFFSET


@dataclass
class Moments:
    """Number of vectors, and each dimension's sum and smallest whole number."""

    n: int
    total: list[int]
    least: np.ndarray


def _moments(vectors: DataFrame) -> Moments | None:
    """Moments of the vectors of the most frequent length (ties to the longer), or None without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(pc.list_value_length(batch.column(0)).drop_null()).to_pylist():
                for _, x in _on_grid(batch.column(0), size) if size else ():
                    if len(x):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(x))),
                                                          pa.array(x.sum(axis=0)), pa.array(x.min(axis=0))], ["size", "dim", "n", "total", "least"])

    found = cut_lineage(vectors.mapInArrow(run, "size long, dim long, n long, total long, least long").groupBy("size", "dim")
                        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("least").alias("least")))
    main = found.where("dim = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if main is None:
        return None
    rows = found.where(F.col("size") == main["size"]).orderBy("dim").collect()
    return Moments(main["n"], [r["total"] for r in rows], np.array([r["least"] for r in rows]))


def bit_planes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes that hold a bit, packed 64 rows to a word, with their dimension and bit; ``y`` is rows x dimensions, not negative."""
    columns = np.ascontiguousarray(y.T)
    words, dims, bits = [], [], []
    for bit in range(int(y.max(initial=0)).bit_length()):
        packed = np.packbits(((columns >> bit) & 1).astype(np.uint8), axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        used = np.flatnonzero(packed.any(axis=1))
        words.append(packed[used])
        dims.append(used)
        bits.append(np.full(len(used), bit))
    if not words:
        return np.zeros((0, 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    dim, bit = np.concatenate(dims), np.concatenate(bits)
    order = np.lexsort((bit, dim))
    return np.concatenate(words)[order], dim[order], bit[order]


def cross_products(y: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two dimensions i <= j: low and high part, where the high one counts 2**HIGH_BIT."""
    out = np.zeros((2, y.shape[1], y.shape[1]), np.int64)
    words, dim, bit = bit_planes(y)
    first = np.flatnonzero(np.diff(dim, prepend=-1))  # the first plane of each dimension that has any
    weight = np.stack([np.where(bit < HIGH_BIT, 1 << bit, 0), np.where(bit >= HIGH_BIT, 1 << np.maximum(bit - HIGH_BIT, 0), 0)])
    for k, start in enumerate(first):
        end = first[k + 1] if k + 1 < len(first) else len(dim)
        for p in range(start, end):
            common = np.bitwise_count(words[start:] & words[p]).sum(axis=1, dtype=np.int64)
            out[:, dim[p], dim[first[k:]]] += np.add.reduceat(common * weight[:, start:], first[k:] - start, axis=1) << bit[p]
    return out


def _covariance(vectors: DataFrame, moments: Moments) -> np.ndarray:
    """Covariance with divisor n; whole numbers up to the last division."""
    least, size = moments.least, len(moments.least)
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.zeros((2, size, size), np.int64)
        for batch in batches:
            for _, x in _on_grid(batch.column(0), size):
                part = cross_products(x - least)
                low += part[0]
                high += part[1] + (low >> HIGH_BIT)
                low &= (1 << HIGH_BIT) - 1
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(low[upper]), pa.array(high[upper])], ["i", "j", "low", "high"])

    wide = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("low", "high")]
    found = vectors.mapInArrow(run, "i long, j long, low long, high long").groupBy("i", "j").agg(*wide).toArrow()
    n, shifted = moments.n, [t - moments.n * int(m) for t, m in zip(moments.total, least, strict=True)]
    out = np.zeros((size, size))
    for i, j, low, high in zip(*(found[c].to_pylist() for c in ("i", "j", "low", "high")), strict=True):
        product = int(low) + (int(high) << HIGH_BIT)
        out[i, j] = out[j, i] = (n * product - shifted[i] * shifted[j]) / (n * n)
    return out


def _row_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact sum over each row of a * b, as Python integers, for rows ``a`` below 2**28 in size."""
    out = np.zeros(len(a), object)
    for shift in range(0, 64, 15):  # the last piece keeps the sign
        piece = b >> shift if shift == 60 else (b >> shift) & 0x7FFF
        out += (a * piece).sum(axis=1).astype(object) << shift
    return out


@dataclass
class Whitening:
    """Means, as a whole number and a rest in n-ths, and the scaled components of a fit."""

    n: int
    near: np.ndarray
    rest: np.ndarray
    scaled: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.near) - self.rest / self.n) @ self.scaled

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of (n*x - S)**2."""
        x = x - self.near
        square, mixed = _row_products(x, x), _row_products(x, np.broadcast_to(self.rest, x.shape))
        return self.n**2 * square - 2 * self.n * mixed + sum(int(r) ** 2 for r in self.rest)


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size, k = fit.scaled.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k + 1))
        for batch in batches:
            for _, x in _on_grid(batch.column(0), size):
                rows = np.column_stack([fit.project(x), np.ones(len(x))])
                sums += rows.T @ rows
        i, j = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(sums.ravel())], ["i", "j", "value"])

    found = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((k + 1, k + 1))
    sums[found["i"].to_numpy(), found["j"].to_numpy()] = found["value"].to_numpy() / fit.n
    return float(np.abs(sums[:k, :k] - np.outer(sums[:k, k], sums[:k, k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened values of every usable vector on the strongest components.

    Unusable are null vectors, vectors with null or non-finite entries or with
    entries of 2**20 or more, and those of another length than most.  They
    give no rows and have no part in the fit.  One row per vector and component:
    ``vec_id``, ``component`` from 1 by falling variance, ``n`` vectors in the
    fit, ``deviation`` (sum over dimensions of (n*x - S)**2, exact),
    ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the covariance of all whitened values is from
    the identity).  Repeated rows and null ids are kept.  Components without
    variance explain 0 and have null as ``whitened``.  Without usable vectors
    the result is empty.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(vector_column).cast("array<double>").alias("vector"), F.col(id_column).cast("long").alias("vec_id"))
    moments = _moments(rows.select("vector"))
    if moments is None:
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = _covariance(rows.select("vector"), moments)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    whole = float(np.trace(covariance))
    strong = variance > max(whole, 0) * 1e-13
    near = np.array([(2 * t + moments.n) // (2 * moments.n) for t in moments.total])
    rest = np.array([t - moments.n * int(m) for t, m in zip(moments.total, near, strict=True)])
    fit = Whitening(moments.n, near, rest, axes[:, strong] / np.sqrt(variance[strong]))
    error = _identity_error(rows.select("vector"), fit)
    size, weak = len(near), int((~strong).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chosen, x in _on_grid(batch.column(0), size):
                values = np.column_stack([fit.project(x), np.full((len(x), weak), np.nan)])
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(chosen)), pa.array(list(fit.deviation(x)), pa.decimal128(38, 0)),
                                                  pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))], ["vec_id", "deviation", "values"])

    shares = [float(v) / whole if s else 0.0 for v, s in zip(variance, strong, strict=True)]
    return (rows.mapInArrow(run, "vec_id long, deviation decimal(38,0), values array<double>")
            .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(moments.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(shares), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened values of the whole ``embeddings`` table.

    ``deviation`` is a long here, which holds for up to some hundred million vectors; :func:`whiten` has no such limit.
    """
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
