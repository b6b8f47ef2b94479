"""How far the vocabulary of each source is from that of the other sources of its language.

Tasks count terms with Arrow's own string and grouping functions, so no
document is walked in Python.  The counts are merged by Spark and dealt again
as columnar shards of whole terms; each shard adds up its part of every
divergence.  All arithmetic is on whole numbers, so results don't depend on how
the work is dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulytics.llm.joins import broadcast_if_small
from aulytics.session import cut_lineage

#: What stands between terms: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 10
#: Most ranks of distinctive terms per source.
TOP_TERMS = 10
#: Text that a task splits at once, in bytes; a longer document is split alone.
SLICE_BYTES = 1 << 22
#: Counts that a task gathers before it merges and hands them on.
MERGED_COUNTS = 1_000_000
#: Most entries (terms times sources) that a shard holds, but for a single term.
SHARD_ENTRIES = 1 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, done + SLICE_BYTES, side="right")))
        yield batch.slice(first, end - first)
        first = end


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term, by language and source, in a batch without nulls.

    The empty term counts every document, so that sources without terms are listed too.
    """
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    text = pc.binary_join_element_wise(" ", batch.column("text"), "")  # the first part is the empty term
    parts = pc.split_pattern_regex(pc.ascii_lower(text.cast(pa.large_string())), BETWEEN_TERMS)
    term = pc.list_flatten(parts).dictionary_encode()
    words = pa.table({"row": pc.list_parent_indices(parts), "term": term.indices})
    words = words.group_by(["row", "term"]).aggregate([([], "count_all")])
    counted = pa.table({"lang": lang.indices.take(words["row"]), "source": source.indices.take(words["row"]), "term": words["term"], "seen": words["count_all"]})
    counted = counted.group_by(["lang", "source", "term"]).aggregate([("seen", "sum"), ([], "count_all")])
    return pa.table({"lang": lang.dictionary.take(counted["lang"]), "source": source.dictionary.take(counted["source"]),
                     "term": term.dictionary.take(counted["term"]).cast(pa.string()), "seen": counted["seen_sum"], "documents": counted["count_all"]})


def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    merged = pa.concat_tables(counts).group_by(["lang", "source", "term"]).aggregate([("seen", "sum"), ("documents", "sum")])
    return merged.rename_columns(["lang", "source", "term", "seen", "documents"]).to_batches(max_chunksize=100_000)


def _share(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / whole), in steps that stay within 64 bits."""
    out, rest = count // whole, count % whole
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shard_divergence(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """A shard's part of the divergence of every two sources, and the most distinctive terms of each source in it.

    ``terms`` holds whole terms of one language with their counts by source,
    ``sources`` all sources of that language with their totals.
    """
    terms, sources = terms.sort_by("term"), sources.sort_by("source")
    listed = terms["sources"].combine_chunks()
    row, entry = pc.list_parent_indices(listed).to_numpy(), pc.list_flatten(listed)
    name = sources["source"].combine_chunks()
    seen = np.zeros((len(name), len(terms)), np.int64)
    if len(terms):
        seen[pc.index_in(pc.struct_field(entry, "source"), name).to_numpy(), row] = pc.struct_field(entry, "seen").to_numpy()
    kept = 2 * sources["terms"].to_numpy()
    p = _share(seen + 2, (sources["total"].to_numpy() + kept)[:, None]) if len(terms) else seen
    q = _share(terms["seen"].to_numpy() + 2, sources["lang_total"].to_numpy()[:1] + kept[:1]) if len(terms) else seen[0]
    who, part, item, value = [], [], [], []
    for k in range(len(name)):
        others = np.delete(np.arange(len(name)), k)
        own = np.flatnonzero((seen[k] > 0) & (p[k] > q))
        gain = _apart(p[k, own], q[own])
        top = np.argsort(-gain, kind="stable")[:TOP_TERMS]
        who.append(np.full(len(others) + len(top), k))
        part += ["pair"] * len(others) + ["term"] * len(top)
        item += [name.take(pa.array(others)), terms["term"].combine_chunks().take(pa.array(own[top]))]
        value += [_apart(p[k], p[others]).sum(axis=1), gain[top]]
    rows = name.take(pa.array(np.concatenate(who)))
    return pa.table({"lang": sources["lang"].combine_chunks().take(pa.array(np.zeros(len(rows), np.int64))), "source": rows, "part": pa.array(part, pa.string()),
                     "item": pa.concat_arrays(item), "value": np.concatenate(value)})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every two sources of a language, and the terms that set a source apart from its language.

    Uses the columns ``text``, ``lang`` and ``source``; nulls count as ``''``
    and repeated rows as documents of their own.  Terms are runs of letters and
    non-ASCII characters, with only A-Z lower-cased.  A language keeps the terms
    that stand in at least ``min_documents`` of its documents.  Smoothed shares
    p and q in thousand millionths differ by floor((p - q)**2 / (p + q)).

    Rows with part ``pair`` hold this sum over all kept terms for each other
    source of the language (0 without kept terms); rows with part ``term`` the
    ``top_terms`` terms whose share in the source exceeds that in the language
    by most.  ``rank`` counts from 1 by falling value, then by item.  An empty
    table gives no rows.
    """
    if top_terms > TOP_TERMS:
        raise ValueError(f"at most {TOP_TERMS} terms")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches:
            for part in _slices(batch):
                counts.append(count_terms(part))
                if sum(map(len, counts)) > MERGED_COUNTS:
                    yield from merge_counts(counts)
                    counts = []
        if counts:
            yield from merge_counts(counts)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = cut_lineage(texts.mapInArrow(count, "lang string, source string, term string, seen long, documents long")
                         .groupBy("lang", "source", "term").agg(F.sum("seen").alias("seen"), F.sum("documents").alias("documents")))
    kept = cut_lineage(counts.where("term != ''").groupBy("lang", "term")
                       .agg(F.sum("documents").alias("documents"), F.sum("seen").alias("seen"), F.collect_list(F.struct("source", "seen")).alias("sources"))
                       .where(F.col("documents") >= min_documents).drop("documents"))
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.seen").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, "total")
    langs = (sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("lang_total"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, "terms"))
    langs = broadcast_if_small(cut_lineage(langs.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("n") * F.col("terms") / SHARD_ENTRIES)))))
    terms = kept.join(langs.select("lang", "shards"), "lang").withColumn("shard", F.expr("pmod(xxhash64(term), shards)")).drop("shards")
    sources = sources.join(langs.drop("n"), "lang").withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)"))).drop("shards")
    terms = terms.toDF(*terms.columns)  # columns of its own, since both sides come from the same counts
    parts = terms.groupBy("lang", "shard").cogroup(sources.groupBy("lang", "shard")).applyInArrow(
        shard_divergence, "lang string, source string, part string, item string, value long")
    ranked = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source divergence over the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
