"""Finding e-mail addresses, IP addresses, card and phone numbers in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm.tagger import WINDOW, CharTagger, encode, tag_spans
from aulytics.llm.text import TextSlice, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

#: A match without its group is no find: the first characters go by at once there, so a long run is read only once.
_PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
)

#: An address as people write it against collectors; only those that the tagger points at count.
_WRITTEN_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

#: Stretches of labelled text that the tagger learns from, drawn by a hash of the document's id.
MAX_TRAINING = 3000
#: Documents that are searched for them.
MAX_TRAINING_DOCS = 20_000
#: Text around a digit, @ or (at) that the tagger reads at least.
CONTEXT = 24


def _mask(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in chars]] = True
    return out


_DIGIT, _AT, _OPEN, _CLOSE = _mask("0123456789"), _mask("@"), _mask("(["), _mask(")]")
_NUMBER = _mask("0123456789 ().+-")
_ADDRESS = _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")


def _passes(kind: int, match: str) -> bool:
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.split("."))
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == 2:
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != 3 or 9 <= len(digits) <= 15


def _runs(inside: np.ndarray, marked: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of ``inside`` within one document that hold a marked byte."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[edges] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    seen = np.concatenate([[0], np.cumsum(marked)])
    held = seen[end] > seen[start]
    return start[held], end[held]


def pattern_spans(part: TextSlice) -> list[tuple[int, int, int, int]]:
    """Document, kind, start and end (in bytes of the slice) of all pattern matches.

    No match leaves a run of the characters its pattern allows, so the patterns
    are only tried on runs with a digit or an @.
    """
    out = []
    for kinds, inside, marked in (((0,), _ADDRESS, _AT), ((1, 2, 3), _NUMBER, _DIGIT)):
        start, end = _runs(inside[part.data], marked[part.data], part.offsets)
        for doc, a, b in zip(part.doc_of(start).tolist(), start.tolist(), end.tolist(), strict=True):
            run = part.data[a:b].tobytes().decode("ascii")
            for kind in kinds:
                out += [(doc, kind, a + m.start(), a + m.end()) for m in _PATTERNS[kind].finditer(run) if m[1] and _passes(kind, m[0])]
    return out


def _at_signs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every ``@``, ``(at)`` and ``[at]``."""
    single, n = np.flatnonzero(_AT[data]), max(0, len(data) - 3)
    spelt = np.flatnonzero(_OPEN[data[:n]] & (data[1 : n + 1] == ord("a")) & (data[2 : n + 2] == ord("t")) & _CLOSE[data[3 : n + 3]])
    return np.concatenate([single, spelt]), np.concatenate([single + 1, spelt + 4])


def _stretches(part: TextSlice) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of the text near digits and at signs, one of which every kind contains.

    Around an at sign the whole name and host belong to it, also behind a space.
    """
    data, digit = part.data, np.flatnonzero(_DIGIT[part.data])
    left, right = _at_signs(data)
    if not len(digit) + len(left):
        return
    padded = np.concatenate([data, [0, 0]])
    breaks = np.concatenate([[-1], np.flatnonzero(~_ADDRESS[data]), [len(data)]])
    name = breaks[np.searchsorted(breaks, left - (padded[left - 1] == 32)) - 1]
    host = breaks[np.searchsorted(breaks, np.minimum(right + (padded[right] == 32), len(data)))] + 1
    doc = part.doc_of(np.concatenate([digit, left]))
    start = np.maximum(np.concatenate([digit - CONTEXT, np.minimum(left - CONTEXT, name)]), part.offsets[doc])
    end = np.minimum(np.concatenate([digit + CONTEXT + 1, np.maximum(right + CONTEXT, host)]), part.offsets[doc + 1])
    order = np.argsort(start, kind="stable")
    start, end, doc = start[order], np.maximum.accumulate(end[order]), doc[order]
    first = np.flatnonzero(np.concatenate([[True], start[1:] >= end[:-1]]))
    last = np.append(first[1:], len(start)) - 1
    for d, a, b in zip(doc[first].tolist(), start[first].tolist(), end[last].tolist(), strict=True):
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while b < part.offsets[d + 1] and data[b] & 0xC0 == 0x80:
            b += 1
        yield d, a, b


def _variants(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The same example as people also write it: ``name (at) host``, or a phone number without its country code."""
    out, moved, at = "", [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            return text, spans
        match = text[a:b]
        if kind == 0:
            match = match.replace("@", str(rng.choice([" (at) ", "(at)", " [at] ", " @ "])))
        elif kind == 3 and "(" in match:
            match = match[match.index("(") :]
        out += text[at:a]
        moved.append((kind, len(out), len(out) + len(match)))
        out, at = out + match, b
    return out + text[at:], moved


def train_tagger(examples: list[tuple[str, list[Span]]], steps: int = 300, seed: int = 5) -> CharTagger | None:
    """Train on texts with labelled spans, each cut to a window; None without any example."""
    if not examples:
        return None
    rng = np.random.default_rng(seed)
    codes, tags = np.zeros((2 * len(examples), WINDOW), np.int64), np.zeros((2 * len(examples), WINDOW), np.int64)
    for k, example in enumerate(x for e in examples for x in (e, _variants(*e, rng))):
        text, spans = example
        whole = np.zeros(len(text), np.int64)
        for kind, a, b in spans:
            whole[a:b] = 2 * kind + 2
            whole[a] = 2 * kind + 1
        skip = int(rng.integers(0, max(1, len(text) - WINDOW + 1)))
        piece = encode(text)[skip : skip + WINDOW]
        codes[k, : len(piece)], tags[k, : len(piece)] = piece, whole[skip : skip + WINDOW]
    tagger = CharTagger(len(KINDS))
    tagger.fit(codes, tags, steps)
    return tagger


def labelled_examples(texts: DataFrame) -> list[tuple[str, list[Span]]]:
    """Short texts around digits and at signs from a bounded sample of documents, labelled by the patterns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in slices(batch.column(1)):
                found = pattern_spans(part)
                for doc, a, b in _stretches(part):
                    text = part.data[a:b].tobytes().decode("utf-8", "replace")
                    points = lambda x, a=a, part=part: len(part.data[a:x].tobytes().decode("utf-8", "replace"))
                    spans = [[k, points(s), points(e)] for d, k, s, e in found if d == doc and a <= s and e <= b]
                    rows.append((batch.column(0)[part.first + doc].as_py(), a, text, spans))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string()),
                                              pa.array([r[3] for r in rows], pa.list_(pa.list_(pa.int64())))], ["doc_id", "start", "text", "spans"])

    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS)
    some = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text")
    rows = some.mapInArrow(run, "doc_id long, start long, text string, spans array<array<long>>")
    rows = rows.orderBy(F.xxhash64("text"), "text").limit(MAX_TRAINING).collect()
    return [(r["text"], [tuple(s) for s in r["spans"]]) for r in rows]


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All spans of personal data in every whole text, by patterns and by the tagger.

    Pattern matches always stay; the tagger adds spans that touch none of them.
    Places are code points, the end exclusive.  A null text has no spans.
    Returns one row per input row with ``base`` (patterns) and ``spans`` (all),
    each sorted by kind and start.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                base: list[list[Span]] = [[] for _ in range(len(part))]
                extra: list[list[Span]] = [[] for _ in range(len(part))]
                point = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                first = point[part.offsets]
                for doc, kind, a, b in pattern_spans(part):
                    base[doc].append((kind, int(point[a] - first[doc]), int(point[b] - first[doc])))
                if shared.value is not None:
                    near = list(_stretches(part))
                    texts = [part.data[a:b].tobytes().decode("utf-8", "replace") for _, a, b in near]
                    for (doc, a, _), text, tags in zip(near, texts, shared.value.tag_stretch([encode(t) for t in texts]), strict=True):
                        shift = int(point[a] - first[doc])
                        for label, s, e in _whole_addresses(text, tag_spans(tags)):
                            if _plausible(label - 1, text[s:e]) and not any(x < e + shift and s + shift < y for _, x, y in base[doc]):
                                extra[doc].append((label - 1, s + shift, e + shift))
                kind = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int64(), "end": pa.int64()}))
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(x)] for x in rows], kind)
                           for rows in (base, [a + b for a, b in zip(base, extra, strict=True)])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), *columns], ["doc_id", "base", "spans"])

    spans = "array<struct<kind:int,start:long,end:long>>"
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")


def _whole_addresses(text: str, tagged: list[Span]) -> list[Span]:
    """Tagged spans, with those on a part of a written address widened to all of it."""
    written = [m.span() for m in _WRITTEN_ADDRESS.finditer(text)] if any(label == 1 for label, _, _ in tagged) else []
    out = [next(((1, a, b) for a, b in written if label == 1 and a < e and s < b), (label, s, e)) for label, s, e in tagged]
    return list(dict.fromkeys(out))


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has what its kind needs: card numbers still have to pass their check digit."""
    if text != text.strip() or kind and not re.search("[0-9]", text):
        return False
    if kind == 0:
        return re.search(r"(@|[(\[]at[)\]])[ ]?[\w-]+\.", text) is not None
    return re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) is not None and _passes(1, text) if kind == 1 else _passes(kind, text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: pattern counts and digest, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(labelled_examples(docs)))

    def joined(column: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
