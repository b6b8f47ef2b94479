"""Rule-based quality filter: repetition counts and distance from what a language normally looks like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.text import SPACE, TextSlice, mix, slices, windows
from aulytics.session import cut_lineage

MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.30
REPEAT_WINDOW = 8

#: Frequent function words of the languages that every document is compared with.
COMMON_WORDS = {
    "en": "the of and a to in is that it was for on are with be by at from this an or as not".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo es".split(),
    "fr": "de la le les des et un une pour dans que qui au du en est pas sur avec par ce".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es".split(),
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})

#: Character classes: everything else (letters beyond ASCII) is class 0.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".,;:'\"()-", "!?", "#*$%&|<>", "@+=/\\_~^`[]{}")
CHAR_CLASS = np.zeros(256, np.int64)
for _k, _chars in enumerate(_CLASSES, 1):
    CHAR_CLASS[[ord(c) for c in _chars]] = _k
N_CLASSES = len(_CLASSES) + 1

#: Largest Jensen-Shannon distances (0 to 1) from the nearest language reference.
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.32
#: Largest mean of the two, for documents that are somewhat odd in both.
MAX_MEAN_DISTANCE = 0.21
#: Shorter documents say too little about their distribution and pass that test.
MIN_CHARS_FOR_CLASSES = 100
MIN_WORDS_FOR_COMMON = 60
#: Documents that make a reference for a language without listed words.
MIN_DOCS_FOR_REFERENCE = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure(part: TextSlice, vocabulary: np.ndarray, order: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    n, data = len(part), part.data
    start, end, doc = part.words()
    sums = part.prefix_hash(lower=False)
    char = (data & 0xC0) != 0x80
    owner = np.repeat(np.arange(n), np.diff(part.offsets))

    def per_doc(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[mask], minlength=n)

    hashes = part.span_hash(sums, start, end)
    lines = [_repeated_lines(part, sums, start), _repeated_words(hashes, doc, n)]
    counts = [np.bincount(doc, minlength=n), per_doc(char & ~SPACE[data], owner), per_doc(_SYMBOL[data], owner), *lines]
    classes = np.bincount(owner[char] * N_CLASSES + CHAR_CLASS[data[char]], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    lowered = part.span_hash(part.prefix_hash(lower=True), start, end)
    at = np.minimum(np.searchsorted(vocabulary, lowered), len(vocabulary) - 1)
    word = np.where(vocabulary[at] == lowered, order[at] + 1, 0)
    width = len(vocabulary) + 1
    return counts, classes, np.bincount(doc * width + word, minlength=n * width).reshape(n, width)


def _repeated_lines(part: TextSlice, sums: np.ndarray, word_start: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    breaks = np.flatnonzero(part.data == 10)
    start = np.sort(np.concatenate([part.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, part.offsets[1:]]))
    doc = np.sort(np.concatenate([np.arange(len(part)), part.doc_of(breaks)]))
    solid = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end, doc = start[solid], end[solid], doc[solid]
    keys = mix(part.span_hash(sums, start, end) ^ mix(doc.astype(np.uint64)))
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(doc, minlength=len(part)) - np.bincount(doc[first], minlength=len(part))


def _repeated_words(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Words inside windows of eight words that stand twice or more in their document."""
    keys = windows(hashes, REPEAT_WINDOW)
    if not len(keys):
        return np.zeros(n, np.int64)
    at = np.flatnonzero(doc[: len(keys)] == doc[REPEAT_WINDOW - 1 :])
    _, which, count = np.unique(mix(keys[at] ^ mix(doc[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    twice = at[count[which] > 1]
    depth = np.zeros(len(hashes) + 1, np.int64)
    depth[twice] += 1
    depth[twice + REPEAT_WINDOW] -= 1
    return np.bincount(doc[np.cumsum(depth)[:-1] > 0], minlength=n)


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts and histograms of every whole text, with the language it claims."""
    words = pa.array(VOCABULARY)
    fields = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in _COUNTS), "classes array<long>", "common array<long>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = next(slices(words))
        edges = listed.offsets
        vocabulary = listed.span_hash(listed.prefix_hash(lower=True), edges[:-1], edges[1:])
        order = np.argsort(vocabulary)
        for batch in batches:
            for part in slices(batch.column(2)):
                counts, classes, common = _measure(part, vocabulary[order], order)
                head = [c.slice(part.first, len(part)) for c in batch.columns[:2]]
                lists = [pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * h.shape[1], h.ravel()) for h in (classes, common)]
                yield pa.RecordBatch.from_arrays([*head, *(pa.array(c.astype(np.int64)) for c in counts), *lists],
                                                 ["doc_id", "lang", *_COUNTS, "classes", "common"])

    return docs.select(F.col(id_column).cast("long"), F.col(lang_column).cast("string"), F.col(text_column).cast("string")).mapInArrow(run, fields)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED_SHARE) * F.col("n_words"))


def language_references(measured: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """Mean histograms of each language over all documents that pass the base rules.

    A language without listed words needs ``MIN_DOCS_FOR_REFERENCE`` of them.
    """
    means = []
    for column, size in (("classes", N_CLASSES), ("common", len(VOCABULARY) + 1)):
        total = F.greatest(F.aggregate(column, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1))
        means.append(F.array(*[F.avg(F.get(column, k) / total) for k in range(size)]).alias(column))
    rows = (measured.where(~base_failed() & F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *means)
            .where(F.col("lang").isin(*COMMON_WORDS) | (F.col("n") >= MIN_DOCS_FOR_REFERENCE)).orderBy("lang").collect())
    return {r["lang"]: {c: np.array([r[c]]) for c in ("classes", "common")} for r in rows}


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distances (root of the divergence in bits) of each row of p from each row of q."""
    out = np.empty((len(p), len(q)))
    for j, ref in enumerate(q):
        m = (p + ref) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
            right = np.where(ref > 0, ref * np.log2(ref / m), 0).sum(1)
        out[:, j] = np.sqrt(np.maximum((left + right) / 2, 0))
    return out


def nearest_reference(lang: pa.Array, histograms: dict[str, np.ndarray], references: dict[str, dict[str, np.ndarray]]) -> list[np.ndarray]:
    """Distance of each document from its nearest reference, for each histogram; 0 where none applies.

    A document is compared with the listed languages and its own.  Without a
    language it is compared with all, unless most of its characters are letters
    beyond ASCII.  Nothing applies to a language without a reference.
    """
    plain = 2 * histograms["classes"][:, 0] <= histograms["classes"].sum(1)
    unnamed = lang.is_null().to_numpy(zero_copy_only=False) & plain
    names = lang.to_numpy(zero_copy_only=False)
    own = {name: names == name for name in references}
    known = np.logical_or.reduce([unnamed, *own.values()])
    out = []
    for column, counts in histograms.items():
        share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        nearest = np.full(len(share), np.inf)
        for name, reference in references.items():
            at = np.flatnonzero(known if name in COMMON_WORDS else own[name] | unnamed)
            nearest[at] = np.minimum(nearest[at], jensen_shannon(share[at], reference[column])[:, 0])
        out.append(np.where(np.isinf(nearest), 0, nearest))
    return out


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Judge every document by repetition, length and distance from its nearest language reference.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in
    repeated windows of eight words.  ``kept``: passes that and lies within
    the allowed Jensen-Shannon distances of a language reference, for
    character classes and for common words.  Each distance is only tested from
    a minimum length on, and only for languages with a reference.  A null text
    has no words and fails.  Returns one row per input row.
    """
    measured = cut_lineage(measure_documents(docs, id_column, text_column, lang_column))
    references = language_references(measured)
    names = ["doc_id", *_COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            histograms = {c: batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("classes", "common")}
            found = nearest_reference(batch.column("lang"), histograms, references)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, found), batch.column("n_chars")],
                                             [*names, "char_distance", "word_distance", "n_chars"])

    n_chars = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    scored = measured.withColumn("n_chars", n_chars).mapInArrow(run, ", ".join(f"{c} long" for c in names) + ", char_distance double, word_distance double, n_chars long")
    char, word = F.col("char_distance"), F.col("word_distance")
    odd = (((F.col("n_chars") >= MIN_CHARS_FOR_CLASSES) & (char > MAX_CHAR_DISTANCE))
           | ((F.col("n_words") >= MIN_WORDS_FOR_COMMON) & ((word > MAX_WORD_DISTANCE) | (char + word > 2 * MAX_MEAN_DISTANCE))))
    return (scored.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~odd)
            .select(*names, "base_failed", "kept", "char_distance", "word_distance"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
