"""Near duplicates by one-permutation MinHash.

One hash of every two-word shingle gives a whole signature: the hash range is
cut into bins, and each bin keeps its smallest hash.  Empty bins borrow from a
filled one that is drawn for each bin apart.  Bands of the signature are
buckets of documents that may be alike.  A bucket of m documents makes a star
of m - 1 candidates around one of them instead of all its pairs; only members
that the star leaves unconnected get further stars.  Every candidate is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.components import connected_components
from aulytics.llm.joins import broadcast_if_small
from aulytics.llm.text import TextSlice, mix, slices, windows
from aulytics.session import cut_lineage

SHINGLE_WORDS = 2
#: Documents of similarity 0.8 miss each other in all buckets with a chance of 3 in a million.
BANDS, BAND_BINS = 42, 6
BINS = 256
#: Sketch bits, one a bin, in which two documents of similarity 0.8 may differ: 26 are expected, and over 56 seen once in a hundred million.
MAX_DIFFERENT_BITS = 56
#: Bits of the parity map: each shingle flips one, so two sets differ in at least as many shingles as their maps in bits.
PARITY_BITS = 1024
#: Documents whose signatures a task computes at once.
CHUNK = 1000

_U = np.uint64
_SALT = mix(np.arange(1, BINS + 1, dtype=_U))
#: Row i lists all bins in an order of its own; bin i borrows from the first filled one.
_LENDERS = np.argsort(mix(_SALT[:, None] * _U(31) + _SALT), axis=1)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and where each document's begin; a single word is one shingle."""
    start, end, doc = part.words()
    hashes = part.span_hash(part.prefix_hash(lower=True), start, end)
    pairs = windows(hashes, SHINGLE_WORDS)
    inside = doc[1:] == doc[:-1] if len(doc) else np.zeros(0, bool)
    lone = np.flatnonzero(np.bincount(doc, minlength=len(part))[doc] == 1)
    shingles, owner = np.concatenate([pairs[inside], mix(hashes[lone])]), np.concatenate([doc[1:][inside], doc[lone]])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(part) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smallest hash of every bin for each document that has shingles; empty bins borrow from filled ones."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cell = owner * BINS + (shingles >> _U(56)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(cell, prepend=-1))  # hashes are sorted, so the first of each bin
    own, filled = np.zeros((len(first) - 1) * BINS, _U), np.zeros((len(first) - 1) * BINS, bool)
    own[cell[smallest]], filled[cell[smallest]] = shingles[smallest], True
    out, filled = own.copy(), filled.reshape(-1, BINS)
    doc, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(BINS):
        if not len(doc):
            break
        lender = _LENDERS[empty, turn]
        found = filled[doc, lender]
        out[doc[found] * BINS + empty[found]] = own[doc[found] * BINS + lender[found]]
        doc, empty = doc[~found], empty[~found]
    return out.reshape(-1, BINS)


def _buckets(signature: np.ndarray) -> np.ndarray:
    out = np.broadcast_to(_SALT[:BANDS], (len(signature), BANDS))
    for k in range(BAND_BINS):
        out = mix(out * _U(3) + signature[:, k : BANDS * BAND_BINS : BAND_BINS])
    return out


def _sketch(signature: np.ndarray) -> np.ndarray:
    """One bit a bin."""
    return np.packbits((mix(signature + _SALT) & _U(1)).astype(np.uint8), axis=1)


def _parity(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * PARITY_BITS + (shingles % _U(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=(len(first) - 1) * PARITY_BITS) & 1).astype(np.uint8).reshape(-1, PARITY_BITS), axis=1)


def _longs(rows: np.ndarray, missing: np.ndarray) -> pa.Array:
    """Rows of bytes or 64-bit numbers as lists of longs, or null."""
    rows = np.ascontiguousarray(rows).view(np.int64)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
    return pa.compute.if_else(pa.array(missing), pa.scalar(None, lists.type), lists)


def _describe(texts: DataFrame) -> DataFrame:
    """Size, fingerprint, bit maps and buckets of every document's shingle set; all but the size are null without shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                every, ends = shingle_sets(part)
                for k in range(0, len(part), CHUNK):
                    first = ends[k : k + CHUNK + 1]
                    shingles, first = every[first[0] : first[-1]], first - first[0]
                    size = np.diff(first)
                    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(shingles), dtype=_U)])
                    key = mix((sums[first[1:]] - sums[first[:-1]]) ^ size.astype(_U)).view(np.int64)
                    signature = signatures(shingles, first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(part.first + k, len(size)), pa.array(size), pa.array(key, mask=size == 0),
                         *(_longs(v, size == 0) for v in (_sketch(signature), _parity(shingles, first), _buckets(signature)))],
                        ["doc_id", "n", "key", "sketch", "parity", "buckets"])

    return texts.mapInArrow(run, "doc_id long, n long, key long, sketch array<long>, parity array<long>, buckets array<long>")


def _different_bits(column: str, words: int) -> Column:
    return sum((F.bit_count(F.col(f"x.{column}")[k].bitwiseXOR(F.col(f"y.{column}")[k])) for k in range(words)), F.lit(0))


def _may_link() -> Column:
    """Whether sizes and bit maps of two documents ``x`` and ``y`` allow a similarity of 0.8, where at most a ninth of all shingles differ."""
    return ((5 * F.least("x.n", "y.n") >= 4 * F.greatest("x.n", "y.n")) & (_different_bits("sketch", BINS // 64) <= MAX_DIFFERENT_BITS)
            & (9 * _different_bits("parity", PARITY_BITS // 64) <= F.col("x.n") + F.col("y.n")))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of documents with 100 * intersection >= 80 * union of their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                shingles, first = shingle_sets(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)),
                                                  pa.ListArray.from_arrays(first.astype(np.int32), shingles.view(np.int64))], ["node", "shingles"])

    met = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = (texts.join(broadcast_if_small(met), "doc_id", "left_semi").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"]))
    one, two = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"s{k}")) for k in "ab")
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("common") >= 80 * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def _met(members: DataFrame, centres: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links of centres with members of their bucket that they aren't connected with yet."""
    x, y = members.alias("x"), broadcast_if_small(centres, "parity").alias("y")
    pairs = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root")) & _may_link())
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    return cut_lineage(_confirmed(cut_lineage(pairs), texts))


def _linked(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of documents as ``node`` and ``root``, from stars in buckets with columns ``bucket``, ``node``, ``n`` and bit maps.

    The first centre of a bucket meets all its members and then leaves it.
    Most of the others are connected by then.  Those outside of the largest
    connected part become centres too, so every pair that shares a bucket has
    met or is connected in the end.
    """
    members = cut_lineage(members.withColumn("root", F.col("node")))
    first = cut_lineage(members.groupBy("bucket").agg(F.min(F.struct("node", "n", "sketch", "parity", "root")).alias("c")).select("bucket", "c.*"))
    links = _met(members, first, texts)
    groups = connected_components(links)
    rest = members.drop("root").join(broadcast_if_small(first.select("bucket", "node")), ["bucket", "node"], "left_anti")
    rest = cut_lineage(rest.join(broadcast_if_small(groups), "node", "left").withColumn("root", F.coalesce("root", "node")))
    parts = (rest.groupBy("bucket", "root").count().groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("parts"), F.max_by("root", F.struct("count", "root")).alias("main")).where("parts > 1").drop("parts"))
    rest = cut_lineage(rest.join(broadcast_if_small(cut_lineage(parts)), "bucket"))
    found = _met(rest, rest.where("root != main"), texts)
    return groups if found.isEmpty() else connected_components(links.union(found))


def minhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of 0.8 or more on two-word shingles.

    Returns for every row the document's id, the size of its shingle set,
    ``component_id`` (the smallest id of its group) and ``kept`` (whether the
    document is that one).  Equal sets are always linked, also those of repeated
    rows.  A document without words is alone.  Rows with a null id are kept and
    linked with nothing, since no group could name them.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    described = cut_lineage(_describe(texts))
    sets = cut_lineage(described.where("key is not null and doc_id is not null").groupBy("key")
                       .agg(F.min(F.struct("doc_id", "n", "sketch", "parity", "buckets")).alias("d")).select("key", F.col("d.doc_id").alias("node"), "d.n", "d.sketch", "d.parity", "d.buckets"))
    shared = cut_lineage(sets.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().where("count > 1").select("bucket"))
    members = sets.select("node", "n", "sketch", "parity", F.explode("buckets").alias("bucket")).join(broadcast_if_small(shared), "bucket", "left_semi")
    roots = sets.select("key", "node").join(_linked(members, texts), "node", "left").select("key", F.coalesce("root", "node").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (described.select("doc_id", "n", "key").join(roots, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of two-word shingles over the whole ``documents`` table."""
    return minhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
