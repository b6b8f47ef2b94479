"""Source divergence against plain Python integers, on texts that are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from aulytics.llm import source_divergence

SCHEMA = "text string, lang string, source string, seen string, term string"


def divergences(rows):
    found, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang or ""].add(source or "")
        found[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(count, kept=kept):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // whole for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(found[lang, s]) for s in names}, shares(sum((found[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names - {s})
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if found[lang, s][t] and p[s][t] > q[t])[:10]
            out |= {(lang, s, part, item.decode(), -value, rank) for part, ranked in (("pair", pairs), ("term", terms))
                    for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("entries", [40, source_divergence.SHARD_ENTRIES])
def test_matches_plain_integers(spark, monkeypatch, entries):
    monkeypatch.setattr(source_divergence, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 2000)
    rng = random.Random(2)
    rows = [(" ".join(rng.choice(["The", "the", "é", "É", "don't", "x1y", "Ünit", "river", "road", "zoo", f"rare{rng.randrange(99)}"])
                      for _ in range(rng.randrange(60))), rng.choice(["en", "es", None]), rng.choice(["a", "b", "ñ", "z", None])) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "de", "one"), ("few words", "de", "two"), ("few words", "de", "two"), (" ".join(["sea"] * 9000), "en", "a"), (None, None, None)]
    got = source_divergence.source_divergence(spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == divergences(rows)


def test_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
