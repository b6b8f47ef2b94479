"""MinHash near duplicates against a comparison of all pairs, on texts that are made up for the tests."""

import random
import re

import numpy as np
import pytest

from aulytics.llm import minhash_dedup
from aulytics.llm.text import slices

SCHEMA = "doc_id long, text string, node string, n string, root string, bucket string"


def groups_by_all_pairs(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def compare(spark, rows):
    frame = spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], SCHEMA)
    got = minhash_dedup.minhash_groups(frame).collect()
    assert len(got) == len(rows)
    expected = groups_by_all_pairs(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected
    return expected


def test_odd_texts(spark):
    rng = random.Random(3)
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(50_000))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "Two one", "one two one two one", long, f"{long} end", "é à é", "É à é", "a b c d e f", "a b c d e g"]
    rows = [(7 * k, t) for k, t in enumerate(texts)]
    compare(spark, [*rows, rows[8], rows[3]])


def test_many_versions_of_one_text(spark):
    """Versions that are too far from a centre still find each other."""
    rng = np.random.default_rng(4)
    base, rows = [f"w{k}" for k in range(90)], []
    for i in range(150):
        version = list(base)
        for place in rng.choice(20, rng.integers(1, 9), replace=False):
            version[4 * place] = f"edit{place}x{rng.integers(3)}"
        rows.append((i, " ".join(version)))
    assert 1 < len({c for _, c, _ in compare(spark, rows).values()}) < len(rows)


def test_no_documents_and_no_ids(spark):
    assert minhash_dedup.minhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = minhash_dedup.minhash_groups(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (3, 3, True)]


@pytest.mark.parametrize("size", [3, 40, 400])
def test_signatures_agree_as_often_as_sets_overlap(size):
    import pyarrow as pa
    shares = []
    for k in range(60):
        common = [f"{k}c{i}" for i in range(size)]
        texts = [" ".join([*common, *(f"{k}{side}{i}" for i in range(size))]) for side in "ab"]
        (part,) = slices(pa.array(texts))
        shingles, first = minhash_dedup.shingle_sets(part)
        one, two = (set(shingles[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True))
        a, b = minhash_dedup.signatures(shingles, first)
        shares.append((a == b).mean() - len(one & two) / len(one | two))
    assert abs(np.mean(shares)) < 0.05
