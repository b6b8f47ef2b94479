"""Packing tokenised documents into training sequences of several lengths."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.text import slices
from aulytics.llm.tokens import shared_tokenizer
from aulytics.session import cut_lineage

#: Sequence lengths, longest first.  All but the longest are never padded.
TIERS = (2048, 1024, 512, 256, 128, 64)
END_OF_TEXT = 1
#: Tokens that one packing block holds in memory.
BLOCK_TOKENS = 4_000_000
#: Tokens of one optimiser step; sequences are dealt to steps of equal size.
STEP_TOKENS = 64 * 2048
#: The end of a task's documents is dealt to parts of a step, which are then joined across tasks.
STEP_PARTS = 8
#: Steps joined from several tasks are numbered from here on, beyond those of any task.
JOINED_STEPS = 1 << 62

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long, step_group long")

Piece = tuple[int, int, int]  # document, first token, end


def plan_sequences(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Deal documents of the given token counts to sequences.

    1. Whole windows of the longest tier are cut from long documents.
    2. What is left of each document goes to the smallest tier that holds it.
    3. From the longest tier down, each document opens a window of its tier and
       the gap is filled from shorter tiers: first documents that fit whole,
       then a part of one more.
    4. Windows that nothing is left to fill are joined and cut along the
       tiers.  One of them is padded, by less than the shortest tier.
    """
    longest, shortest = tiers[0], tiers[-1]
    pools: dict[int, list[Piece]] = defaultdict(list)
    done: list[list[Piece]] = []
    open_windows: list[Piece] = []

    def route(piece: Piece) -> None:
        size = piece[2] - piece[1]
        if size:
            pools[next(t for t in reversed(tiers) if t >= size)].append(piece)

    for doc, n in enumerate(lengths.tolist()):
        whole = n - n % longest
        done += [[(doc, a, a + longest)] for a in range(0, whole, longest)]
        route((doc, whole, n))
    for k, tier in enumerate(tiers):
        while pools[tier]:
            first = pools[tier].pop()
            window, gap = [first], tier - (first[2] - first[1])
            while gap:
                fits = next((t for t in tiers[k + 1:] if t <= gap and pools[t]), None)
                source = fits or next((t for t in reversed(tiers[k:]) if pools[t]), None)
                if source is None:
                    break
                doc, a, b = pools[source].pop()
                take = min(gap, b - a)
                window.append((doc, a, a + take))
                route((doc, a + take, b))
                gap -= take
            if gap:
                open_windows += window
            else:
                done.append(window)
    odd = sum(b - a for _, a, b in open_windows) % shortest
    if odd and done and sum(b - a for _, a, b in done[0]) == longest:
        open_windows += done.pop(0)  # enough tokens for a nearly full padded sequence
    return done + _cut_rest(open_windows, longest, shortest, tiers)


def _cut_rest(pieces: list[Piece], longest: int, shortest: int, tiers: tuple[int, ...]) -> list[list[Piece]]:
    total = sum(b - a for _, a, b in pieces)
    sizes, odd = [], total % shortest
    if odd:  # one sequence takes the odd tokens: padded by less than the shortest tier where there are enough
        sizes.append(min(total, longest - shortest + odd))
        total -= sizes[0]
    for tier in tiers:
        sizes += [tier] * (total // tier)
        total %= tier
    out, queue = [], pieces[::-1]
    for size in sizes:
        window = []
        while size:
            doc, a, b = queue.pop()
            take = min(size, b - a)
            window.append((doc, a, a + take))
            if a + take < b:
                queue.append((doc, a + take, b))
            size -= take
        out.append(window)
    return out


def step_groups(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """Deal sequences to steps of nearly equal token counts: longest first, there and back."""
    groups = max(1, round(int(sizes.sum()) / step_tokens))
    turn, place = np.divmod(np.arange(len(sizes)), groups)
    out = np.empty(len(sizes), np.int64)
    out[np.argsort(-sizes, kind="stable")] = np.where(turn % 2 == 0, place, groups - 1 - place)
    return out


def _last_step_groups(sizes: np.ndarray) -> np.ndarray:
    """Whole steps as far as the sequences go; the parts left over are negative, to be joined with those of other tasks."""
    parts = step_groups(sizes, STEP_TOKENS // STEP_PARTS)
    whole = (int(parts.max()) + 1) // STEP_PARTS
    return np.where(parts < whole * STEP_PARTS, parts // STEP_PARTS, -1 - parts)


def _join_steps(packed: DataFrame) -> DataFrame:
    """Join the parts of steps that tasks left over to steps of nearly equal token counts."""
    parts = packed.where("step_group < 0").groupBy("step_group").agg(F.sum("length").alias("n")).orderBy("step_group").collect()
    if not parts:
        return packed
    sizes = np.array([r["n"] for r in parts], np.int64)
    groups = max(1, round(int(sizes.sum()) / STEP_TOKENS))
    joined = (np.cumsum(sizes) - (sizes + 1) // 2) * groups // sizes.sum() + JOINED_STEPS
    names = packed.sparkSession.createDataFrame([(r["step_group"], int(g)) for r, g in zip(parts, joined, strict=True)], "step_group long, _joined long")
    return (packed.join(F.broadcast(names), "step_group", "left").withColumn("step_group", F.coalesce("_joined", "step_group"))
            .select(*packed.columns))


def _pack_block(doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray, sequence: int, step: int, last: bool) -> tuple[pa.RecordBatch, int, int]:
    plan = plan_sequences(lengths)
    base = np.cumsum(lengths) - lengths
    sizes = np.array([sum(b - a for _, a, b in s) for s in plan], np.int64)
    steps = _last_step_groups(sizes) if last else step_groups(sizes)
    following = step + int(steps.max()) + 1
    steps = np.where(steps < 0, steps - step, steps + step)
    rows = []
    for k, window in enumerate(plan):
        offset = 0
        for doc, a, b in window:
            crc = zlib.crc32(ids[base[doc] + a : base[doc] + b].tobytes())
            rows.append((doc_ids[doc], a, b - a, crc, lengths[doc], sequence + k, offset, sizes[k], steps[k]))
            offset += b - a
    columns = np.array(rows, np.int64).reshape(-1, 9).T
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), sequence + len(plan), following


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens.

    Returns one row per piece of a document: its place in the document and in
    its sequence, and a checksum of its ids.  Each document ends with one
    end-of-text id, so a null or empty text is a document of one token.
    Repeated ids are packed as separate documents.  Each task packs the
    documents it reads, in blocks of bounded size, without a shuffle;
    ``sequence_id`` holds the task's number in its upper bits.  The sequences
    of one ``step_group`` hold about ``STEP_TOKENS`` tokens.

    The tokenizer file is read where the job is started and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = shared_tokenizer(definition.value)
        sequence = step = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                ids, counts = tokenizer.encode(part)
                ends = np.cumsum(counts)
                held.append((keys[part.first : part.first + len(part)], np.insert(ids, ends, END_OF_TEXT), counts + 1))
                size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    out, sequence, step = _pack_block(*map(np.concatenate, zip(*held, strict=True)), sequence, step, last=False)
                    yield out
                    held, size = [], 0
        if held:
            yield _pack_block(*map(np.concatenate, zip(*held, strict=True)), sequence, step, last=True)[0]

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return _join_steps(cut_lineage(rows.mapInArrow(pack, PIECES)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table with the word vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
