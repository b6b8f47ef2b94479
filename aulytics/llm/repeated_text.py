"""Removing long byte strings that repeat anywhere in the corpus, with suffix arrays.

A string of 100 bytes contains one anchor: the 16 bytes whose hash is smallest.
All copies of the string have it in the same place, so the stretches of text
around equal anchors hold every repeat.  Equal stretches are counted by hash;
the different ones around a shared anchor meet in one task, which builds an
enhanced suffix array and scans its longest-common-prefix intervals for
maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.joins import broadcast_if_small
from aulytics.llm.sieve import build_sieve, may_hold
from aulytics.llm.text import TextSlice, mix, slices
from aulytics.session import cut_lineage

#: Shortest repeat, in bytes.
LENGTH = 100
ANCHOR = 16
#: Bytes of text in one suffix array.
BLOCK_BYTES = 1 << 18
#: Documents that a task cuts at once; their texts are held several times while it does.
CUT_ROWS = 250
#: An anchor with more different surroundings is resolved window by window, which needs no common task.
MAX_STRETCHES = 20_000

_SPANS = "array<struct<start:long,end:long>>"


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def anchored_stretches(part: TextSlice) -> tuple[np.ndarray, ...]:
    """Anchor hash, contents hash, document, start and end of the stretch around every anchor."""
    n = len(part.data)
    if n < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = part.prefix_hash(lower=False)
    at = np.arange(n - ANCHOR + 1)
    anchors = part.span_hash(sums, at, at + ANCHOR)
    lowest = _lowest_ahead((anchors >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.diff(part.offsets) >= LENGTH
    first, last = part.offsets[:-1][room], part.offsets[1:][room] - LENGTH
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, first, 1)
    np.add.at(inside, last + 1, -1)
    start = np.flatnonzero(np.cumsum(inside)[: len(chosen)] > 0)
    new = np.ones(len(start), bool)
    new[1:] = chosen[start[1:]] != chosen[start[:-1]]
    head = np.flatnonzero(new)
    begin, end = start[head], start[np.append(head[1:], len(start)) - 1] + LENGTH if len(head) else start[head]
    return anchors[chosen[begin]], part.span_hash(sums, begin, end), part.doc_of(begin), begin, end


def _stretches(texts: DataFrame, anchors: Broadcast | None = None) -> DataFrame:
    """One row per anchor of every text, without those that the sieve doesn't hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                found = anchored_stretches(part)
                if anchors is not None:
                    held = may_hold(anchors.value, found[0])
                    found = tuple(x[held] for x in found)
                anchor, body, doc, begin, end = found
                columns = [pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64)), ids.take(pa.array(doc + part.first)),
                           pa.array(begin - part.offsets[doc]), pa.array((end - begin).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "body", "doc_id", "start", "size"])

    return texts.mapInArrow(run, "anchor long, body long, doc_id long, start long, size int")


def _place_keys(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.astype(np.int64).view(np.uint64)) + start.astype(np.uint64))


def _hashed_places(places: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _place_keys(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["place"])

    return places.select(F.coalesce("doc_id", F.lit(0)), "start").mapInArrow(run, "place long")


def _bytes_of(texts: DataFrame, places: Broadcast) -> DataFrame:
    """The contents of stretches beside their anchors, without those whose place the sieve doesn't hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                anchor, _, doc, begin, end = anchored_stretches(part)
                owner, start = ids.take(pa.array(doc + part.first)), begin - part.offsets[doc]
                held = np.flatnonzero(may_hold(places.value, _place_keys(owner.fill_null(0).to_numpy(), start)))
                owner, start, begin, end = owner.take(pa.array(held)), start[held], begin[held], end[held]
                data = part.data.tobytes()
                cut = [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[held].view(np.int64)), owner, pa.array(start), pa.array(cut, pa.binary())],
                                                 ["anchor", "doc_id", "start", "bytes"])

    return texts.mapInArrow(run, "anchor long, doc_id long, start long, bytes binary")


def maximal_repeats(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> list[tuple[int, np.ndarray]]:
    """All maximal repeats of at least ``length`` bytes: size and every start.

    ``data`` is cut into stretches that end at ``ends``; repeats lie inside
    them.  A repeat is maximal if its occurrences can be extended neither to
    the right nor to the left by the same byte.
    """
    n = len(data)
    stretch_end = np.repeat(ends, np.diff(ends, prepend=0))
    suffix = np.flatnonzero(np.arange(n) + length <= stretch_end)
    if len(suffix) < 2:
        return []
    rank = data.astype(np.uint64)  # ranks of all strings of 1, 2, 4 ... bytes by prefix doubling
    width = 1
    while 2 * width <= length:
        rank = _pair_ranks(rank, width) if width > 2 else _joined(rank, width)
        width *= 2
    whole = np.unique((rank[suffix] << np.uint64(32)) | rank[suffix + length - width], return_inverse=True)[1]
    shared = np.bincount(whole)[whole] > 1
    suffix, whole = suffix[shared], whole[shared]
    if not len(suffix):
        return []
    # What follows the first bytes, up to the end of the stretch, completes the order.
    tail = int((stretch_end[suffix] - suffix).max()) - length
    words = -(-max(tail, 1) // 8)
    at = (suffix + length).astype(np.int32)[:, None] + np.arange(8 * words, dtype=np.int32)  # the largest array here
    valid = at < stretch_end[suffix].astype(np.int32)[:, None]
    rest = np.where(valid, data[np.minimum(at, n - 1)], 0).astype(np.uint8)
    order = np.lexsort([*np.ascontiguousarray(rest).view(">u8").T[::-1], whole])
    suffix, whole, rest, valid = suffix[order], whole[order], rest[order], valid[order]
    same = (rest[1:] == rest[:-1]) & valid[1:] & valid[:-1]
    common = np.where(same.all(1), 8 * words, np.argmin(same, axis=1))
    lcp = np.where(whole[1:] == whole[:-1], length + common, 0)
    return _left_diverse_intervals(suffix, lcp, data, stretch_end)


def _joined(rank: np.ndarray, width: int) -> np.ndarray:
    out = rank << np.uint64(8 * width)
    out[:-width] |= rank[width:]
    return out


def _pair_ranks(rank: np.ndarray, width: int) -> np.ndarray:
    after = np.zeros_like(rank)
    after[:-width] = rank[width:]
    return np.unique((rank << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64)


def _left_diverse_intervals(suffix: np.ndarray, lcp: np.ndarray, data: np.ndarray, stretch_end: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Scan the intervals of the suffix array with a stack; keep those whose left neighbours differ."""
    before = np.where(suffix > 0, data[suffix - 1].astype(np.int64), -1)
    first = (suffix == 0) | (stretch_end[suffix - 1] != stretch_end[suffix])
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | first[1:] | first[:-1])])
    out, stack = [], []  # open intervals: common length, first suffix
    for i, depth in enumerate([*lcp.tolist(), 0]):
        left = i
        while stack and stack[-1][0] > depth:
            size, left = stack.pop()
            if changes[i] > changes[left]:
                out.append((size, suffix[left : i + 1]))
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, left))
    return out


def _later_copies(rows: DataFrame) -> DataFrame:
    """Spans of later occurrences among different stretches around the same anchors."""
    def resolve(anchors: pa.Table) -> pa.RecordBatch:
        bodies = anchors["bytes"].combine_chunks().cast(pa.large_binary())
        edges = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset : bodies.offset + len(bodies) + 1]
        data = np.frombuffer(bodies.buffers()[2], np.uint8)[edges[0] : edges[-1]]
        ends = edges[1:] - edges[0]
        doc, start = anchors["doc_id"].to_numpy(), anchors["start"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, int]] = []
        for size, places in maximal_repeats(data, ends):
            row = np.searchsorted(ends, places, side="right")
            where = start[row] + places - (ends[row - 1] * (row > 0))
            earliest = np.lexsort((where, doc[row]))[0]
            later = (doc[row] != doc[row[earliest]]) | (where != where[earliest])
            found.append((doc[row[later]], where[later], size))
        docs, begins = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        sizes = np.repeat([f[2] for f in found], [len(f[0]) for f in found]).astype(np.int64)
        if not len(docs):
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ([], [], [])], ["doc_id", "start", "end"])
        # Nested repeats cover the same bytes: one span for each run, with the documents laid end to end.
        names, which = np.unique(docs, return_inverse=True)
        room = int((begins + sizes).max()) + 1
        a, b = merged(which * room + begins, which * room + begins + sizes)
        return pa.RecordBatch.from_arrays([pa.array(names[a // room]), pa.array(a % room), pa.array(b - a // room * room)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1), len(anchor)]
            if held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0] and size >= BLOCK_BYTES:
                yield resolve(pa.Table.from_batches(held))
                held, size = [], 0
            lengths = np.cumsum([0, *map(len, batch.column("bytes").to_pylist())])
            done = 0
            for cut in cuts[1:-1]:  # only between anchors
                if size + lengths[cut] - lengths[done] >= BLOCK_BYTES:
                    held.append(batch.slice(done, cut - done))
                    yield resolve(pa.Table.from_batches(held))
                    held, size, done = [], 0, cut
            held.append(batch.slice(done))
            size += int(lengths[-1] - lengths[done])
        if size:
            yield resolve(pa.Table.from_batches(held))

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start long, end long")


def _window_hashes(stretches: DataFrame) -> DataFrame:
    """Every 100-byte window of the stretches as a hash."""
    at = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("i")
    return (stretches.select("doc_id", "start", "bytes", at)
            .select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH))).alias("window")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (bytes, end exclusive) covered by 100-byte strings that also start earlier.

    Earlier means in a document of smaller id, or further ahead in the same one.
    """
    context = texts.sparkSession.sparkContext

    def sieve(hashes: DataFrame) -> Broadcast:
        return context.broadcast(build_sieve(hashes))

    place = F.struct("doc_id", "start")
    repeated = cut_lineage(_stretches(texts).groupBy("anchor").count().where("count > 1").select("anchor"))
    stretches = cut_lineage(_stretches(texts, sieve(repeated)).join(repeated, "anchor", "left_semi"))
    bodies = cut_lineage(stretches.groupBy("anchor", "body").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")))
    copies = (stretches.join(bodies.where("copies > 1").select("anchor", "body", "first"), ["anchor", "body"]).where(place != F.col("first"))
              .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))

    anchors = bodies.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > MAX_STRETCHES).alias("common"))
    different = cut_lineage(bodies.join(anchors, "anchor").select("anchor", "common", "first.*"))
    # The sieve also lets a few other stretches through: they are parts of the texts too, so what repeats in them is a repeat.
    contents = _bytes_of(texts, sieve(_hashed_places(different))).where("doc_id is not null")
    crowded = F.broadcast(different.where("common").select("anchor").distinct())
    windows = _window_hashes(cut_lineage(contents.join(crowded, "anchor", "left_semi")))
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("window", "first")
    common = windows.join(firsts, "window").where(place != F.col("first")).select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    return copies.union(_later_copies(contents.join(crowded, "anchor", "left_anti"))).union(common)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint runs that cover the same bytes."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What repeat removal leaves of every document.

    Returns for every row the id, the size in bytes, the removed bytes and
    runs, and the remaining bytes.  A null text is empty.  Ids should be
    unique; rows that repeat an id with the same text are treated alike.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [merged(np.array(s.values.field(0)), np.array(s.values.field(1))) for s in batch.column(1)]
            spans = [[{"start": a, "end": b} for a, b in zip(x.tolist(), y.tolist(), strict=True)] for x, y in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))], ["doc_id", "spans"])

    gone = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    gone = cut_lineage(gone.mapInArrow(merge, f"doc_id long, spans {_SPANS}"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, CUT_ROWS) for whole in batches for k in range(0, whole.num_rows, CUT_ROWS)):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                body, at, kept = (text or "").encode(), 0, []
                for s in spans or ():
                    kept.append(body[at : s["start"]])
                    at = s["end"]
                rows.append((len(body), len(spans or ()), b"".join([*kept, body[at:]])))
            sizes, runs, kept = ([r[k] for r in rows] for k in range(3))
            removed = [a - len(b) for a, b in zip(sizes, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(broadcast_if_small(gone, "spans"), "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat removal over the whole ``documents`` table, with a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
