"""Exact Jaccard similarity join of documents on word shingles, as groups of near duplicates.

All documents order their shingles alike: rare ones first, then those of a
bounded dictionary of frequent shingles.  If two documents are similar enough,
the first part of their ordered sets must share at least l shingles, where a
longer part allows a larger l.  Documents whose first part holds frequent
shingles would meet many candidates, so they take a longer part and ask for
more shared shingles before the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulytics.llm.components import connected_components
from aulytics.llm.joins import broadcast_if_small
from aulytics.llm.sieve import build_sieve, may_hold
from aulytics.llm.text import TextSlice, mix, slices, windows
from aulytics.session import cut_lineage

SHINGLE_WORDS = 5
#: Entries of the dictionary of frequent shingles; it only steers the order, never the result.
MAX_FREQUENT = 1_000_000
#: Shingle lists of up to this many documents are paired at once; longer ones first meet a pivot.
SMALL_LIST = 32
#: Shingles of a document that its rows in longer lists carry, to count those that a pair shares at once.
CARRIED = 16


def shingle_sets(part: TextSlice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every document; fewer than five words are one shingle."""
    start, end, doc = part.words()
    hashes = part.span_hash(part.prefix_hash(lower=True), start, end)
    runs = windows(hashes, SHINGLE_WORDS)
    first = np.searchsorted(doc, np.arange(len(part) + 1))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a : b - SHINGLE_WORDS + 1])
            keep = np.ones(len(found), bool)
            keep[1:] = found[1:] != found[:-1]
            out.append(found[keep])
        else:
            out.append(windows(hashes[a:b], b - a) if b > a else runs[:0])
    return out


def _set_key(s: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    return int(mix(np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64)]))[0].view(np.int64))


def _parity_maps(sets: list[np.ndarray]) -> pa.Array:
    """Two to four bits for every shingle of a set, in 64-bit words; each shingle flips one bit.

    Two sets differ in at least as many shingles as their maps in bits.  A map's
    length is a power of two, so a longer one folds to the length of a shorter.
    """
    maps = []
    for s in sets:
        bits = 1 << max(6, int(2 * len(s)).bit_length())
        maps.append(np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64))
    ends = np.cumsum([0, *map(len, maps)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(maps) if maps else np.zeros(0, np.int64))


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, sorted by hash, with estimated document counts.

    Each batch of documents reports the shingles that several of its documents
    share, so that the many unique shingles are never shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in slices(batch.column(1)) for s in shingle_sets(part)]
            if sets:
                token, count = np.unique(np.concatenate(sets), return_counts=True)
                twice = count > 1
                yield pa.RecordBatch.from_arrays([pa.array(token[twice].view(np.int64)), pa.array(count[twice].astype(np.int64))], ["token", "seen"])

    counts = cut_lineage(texts.mapInArrow(run, "token long, seen long").groupBy("token").agg(F.sum("seen").alias("seen")).where("seen >= 4"))
    sizes = counts.groupBy(F.floor(F.log2("seen") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for level, n in sizes:
        total += n
        if total > MAX_FREQUENT:
            break
        least = level
    chosen = counts.where(F.floor(F.log2("seen") * 4) >= F.lit(least)).toArrow()
    token, seen = (chosen[c].to_numpy() for c in ("token", "seen"))
    token = token.view(np.uint64)
    order = np.argsort(token)
    return token[order], seen[order]


def _signatures(texts: DataFrame) -> DataFrame:
    """Size, fingerprint and parity map of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()), _parity_maps(sets)], ["doc_id", "n", "node", "parity"])

    return texts.mapInArrow(run, "doc_id long, n long, node long, parity array<long>")


def _leading(s: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray, int]:
    """How many shingles a similar set must share with the leading ones of this set, those, and how many of them are rare."""
    need, cost, rare = -(-3 * len(s) // 4), 0.0, len(s)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
        often = np.where(frequent[at] == s, counts[at], 0)
        order = np.argsort(often, kind="stable")
        cost = float(often[order[: len(s) - need + 1]].mean())
        s, rare = s[order], int((often == 0).sum())
    matches = int(min(4, need, 1 + np.log2(max(cost, 1)) // 2))  # fourfold longer lists ask for one more shared shingle
    lead = s[: len(s) - need + matches]
    return matches, lead, min(rare, len(lead))


def _lists(texts: DataFrame, nodes: DataFrame, dictionary: Broadcast, sieve: Broadcast | None = None) -> DataFrame:
    """One row per document and leading shingle, for one document of each set.

    A sieve leaves out most shingles that no other document leads with.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column(2).to_numpy()
            for part in slices(batch.column(1)):
                rows, tokens, places = [], [], []
                for k, s in enumerate(shingle_sets(part)):
                    node = _set_key(s) if len(s) else None
                    if node == chosen[part.first + k]:
                        matches, lead, rare = _leading(s, *dictionary.value)
                        kept = np.arange(len(lead)) if sieve is None else np.flatnonzero(may_hold(sieve.value, lead))
                        rows.append((node, len(s), matches, rare, len(kept)))
                        tokens.append(lead[kept])
                        places.append(kept)
                if rows:
                    columns = np.array(rows, np.int64)
                    repeated = np.repeat(columns[:, :4], columns[:, 4], axis=0).T
                    yield pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(repeated)), pa.array(np.concatenate(tokens).view(np.int64)),
                                                      pa.array(np.concatenate(places))], ["node", "n", "matches", "rare", "token", "place"])

    documents = texts.join(broadcast_if_small(nodes), "doc_id").select("doc_id", "text", "node")
    return documents.mapInArrow(run, "node long, n long, matches long, rare long, token long, place long")


def _sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Whole shingle sets of the given nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = [s for s in shingle_sets(part) if len(s)]
                if sets:
                    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()),
                                                      pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["node", "shingles"])

    chosen = broadcast_if_small(nodes)
    documents = texts.join(chosen.select("doc_id"), "doc_id", "left_semi")
    return documents.mapInArrow(run, "node long, shingles array<long>").join(chosen.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose parity maps allow a link.

    At most a seventh of all shingles of two linked sets differ.  Their sizes
    differ by a third at most, so one map is as long as the other or twice as long.
    """
    def word(side: str, k: Column) -> Column:
        own = F.col(f"m{side}.parity")
        return F.when(F.size(own) == F.col("words"), F.get(own, k)).otherwise(F.get(own, k).bitwiseXOR(F.get(own, k + F.col("words"))))

    one, two = (nodes.select(F.col("node").alias(k), F.struct("n", "parity").alias(f"m{k}")) for k in "ab")
    met = pairs.join(one, "a").join(two, "b").where(4 * F.least("ma.n", "mb.n") >= 3 * F.greatest("ma.n", "mb.n"))
    met = met.withColumn("words", F.least(F.size("ma.parity"), F.size("mb.parity")))
    different = F.aggregate(F.sequence(F.lit(0), F.col("words") - 1), F.lit(0), lambda total, k: total + F.bit_count(word("a", k).bitwiseXOR(word("b", k))))
    return cut_lineage(met.where(7 * different <= F.col("ma.n") + F.col("mb.n")).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The stored pairs with 100 * intersection >= 75 * union; only their sets are built."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets(texts, cut_lineage(nodes.select("node", "doc_id").join(met, "node")))  # both joins read one shuffle of the sets
    one, two = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"s{k}")) for k in "ab")
    both = pairs.select("a", "b").join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("common") >= 75 * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def _with_carried(lists: DataFrame) -> DataFrame:
    """Add every document's first shingles by hash, ``carried``, and the last hash that they cover, ``reach``."""
    first = (lists.select("node", "token", F.row_number().over(Window.partitionBy("node").orderBy("token")).alias("rank"))
             .where(F.col("rank") <= CARRIED).groupBy("node").agg(F.collect_list("token").alias("carried")))
    reach = F.when(F.size("carried") == CARRIED, F.array_max("carried")).otherwise(F.lit(2**63 - 1))
    return lists.join(first.withColumn("reach", reach), "node")


def _pairs(left: DataFrame, right: DataFrame, extra: Column, carried: bool = False) -> DataFrame:
    """Pairs from common lists whose sizes and possible overlaps allow a link, with enough shared shingles.

    A pair makes one row for every shared shingle.  With ``carried``, the
    carried ones count in the row of the first, and a pair makes no row if
    they are all that it has and too few.
    """
    x, y = left.alias("x"), right.alias("y")
    near = (4 * F.least("x.n", "y.n") >= 3 * F.greatest("x.n", "y.n")) & (7 * F.least("x.most", "y.most") >= 3 * (F.col("x.n") + F.col("y.n")))
    needed, shared = F.least("x.matches", "y.matches") - F.least("x.elsewhere", "y.elsewhere"), F.lit(1)
    if carried:
        common, reach = F.array_intersect("x.carried", "y.carried"), F.least("x.reach", "y.reach")
        covered = F.col("x.token") <= reach
        worthwhile = (F.size(common) >= needed) | (reach < F.lit(2**63 - 1))
        extra = extra & (~covered | ((F.col("x.token") == F.array_min(common)) & worthwhile))
        shared = F.when(covered, F.size(common)).otherwise(1)
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & near & extra)
            .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .agg(F.sum(shared).alias("shared"), F.first(needed).alias("needed"))
            .where("shared >= needed").select("a", "b"))


def similar_sets(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Links between different shingle sets that connect all sets of at least 0.75 similarity.

    Every similar pair is either linked or connected through other links.
    """
    context = texts.sparkSession.sparkContext
    nodes = cut_lineage(signatures.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("parity").alias("parity")))
    dictionary = context.broadcast(frequent_shingles(texts))
    chosen = nodes.select("node", "doc_id")
    repeated = cut_lineage(_lists(texts, chosen, dictionary).groupBy("token").count().where("count > 1").select("token"))
    lists = _lists(texts, chosen, dictionary, context.broadcast(build_sieve(repeated)))
    lists = cut_lineage(lists.join(repeated, "token", "left_semi"))
    # A document that leads with a frequent shingle leads with all its rare ones.  If two such documents
    # meet, rare ones that nobody else leads with are not common to them, which bounds their overlap.
    own, is_rare = Window.partitionBy("node"), F.col("place") < F.col("rare")
    lists = lists.withColumn("most", F.when(is_rare, F.col("n")).otherwise(F.col("n") - F.col("rare") + F.count(F.when(is_rare, 1)).over(own)))
    lists = cut_lineage(lists.where(4 * F.col("most") >= 3 * F.col("n")))
    groups = (lists.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("smallest"), F.max(F.struct("most", "node", "n")).alias("pivot"))
              .where("members > 1"))
    lists = lists.join(groups, "token").where(7 * F.col("most") >= 3 * (F.col("n") + F.col("smallest")))
    # Of the shingles that can be common, it may miss as many as the overlap with its smallest partner
    # allows, so the first common ones stand among the first of these.
    spare = F.col("most") - F.ceil(3 * (F.col("n") + F.greatest(F.ceil(3 * F.col("n") / 4), F.min("smallest").over(own))) / 7)
    lists = cut_lineage(lists.withColumns({"spare": spare, "rank": F.row_number().over(own.orderBy("place", "token"))})
                        .where(is_rare | (F.col("rank") <= F.col("spare") + F.col("matches"))).drop("spare", "rank", "place", "rare"))

    long = F.col("members") > SMALL_LIST
    spread = lists.groupBy("node").agg(F.count(F.when(long, 1)).alias("in_long"), F.count(F.when(~long, 1)).alias("in_short"))
    lists = lists.join(spread, "node").withColumn("elsewhere", F.when(long, F.col("in_short")).otherwise(F.col("in_long")))
    short_lists, long_lists = lists.where(~long), lists.where(long)

    to_pivot = (long_lists.where((F.col("node") != F.col("pivot.node")) & (7 * F.col("most") >= 3 * (F.col("n") + F.col("pivot.n"))))
                .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")))
    first = _pairs(short_lists, short_lists, F.col("x.node") < F.col("y.node")).union(to_pivot).distinct()
    links = cut_lineage(_verified(_possible(first, nodes), texts, nodes))

    # Members of a long list that are connected already need no comparison; the others meet the whole list.
    known = connected_components(links)
    labelled = long_lists.join(known, "node", "left").withColumn("group", F.coalesce("root", "node"))
    largest = (labelled.groupBy("token", "group").count().groupBy("token")
               .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    labelled = cut_lineage(_with_carried(labelled.join(largest, "token").drop("pivot")))
    apart = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    rest = _pairs(labelled.where("group != main"), labelled, apart, carried=True)
    return links.union(_verified(_possible(rest, nodes), texts, nodes))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of 0.75 or more.

    Returns for every row the document's id, the size of its shingle set and
    ``component_id``, the smallest id of its group.  Equal sets are always
    linked, unless they are empty: a document without words is alone.  A null
    id is kept and is the smallest of its group only if all others are null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signatures = cut_lineage(_signatures(texts))
    roots = connected_components(similar_sets(texts, signatures))
    nodes = signatures.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    groups = nodes.join(nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return (signatures.select("doc_id", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
