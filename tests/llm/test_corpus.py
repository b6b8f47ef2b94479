"""Corpus operators against brute-force versions on small made-up rows, with odd ones among them."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aulytics.llm import (chat_format, decontamination, line_dedup, near_duplicates, packing, personal_data, quality_classifier,
                          quality_rules, repeated_text, sieve, tagger, url_filter)
from aulytics.llm.text import slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, body string"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("lorem ipsum dolor sit amet tempor magna aliqua erat quis nostrud velit".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, a near copy, a shared passage, a null, an empty and a very long text, a repeated row."""
    base, passage = words(1, 60), " ".join(words(2, 40))
    texts = [" ".join(base), " ".join(base), " ".join([*base[:58], "other"]), None, "", "one", "ONE", "  \n\t ",
             f"{' '.join(words(3, 30))}\n{passage}\nend", f"{' '.join(words(4, 30))}\n{passage}\nfin", " ".join(words(5, 60_000)), "é" * 150, "é" * 150 + "x"]
    out = [(i, t, "en" if i % 2 else None, "s", None, "extra") for i, t in enumerate(texts)]
    return [*out, out[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def groups_by_all_pairs(rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, rows):
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_all_pairs(rows)


@pytest.mark.parametrize("carried", [2, 16])
def test_near_duplicates_of_one_text_with_many_versions(spark, monkeypatch, carried):
    """Versions that are too far from the pivot of their lists still find each other."""
    monkeypatch.setattr(near_duplicates, "SMALL_LIST", 4)
    monkeypatch.setattr(near_duplicates, "CARRIED", carried)
    rng, base, rows = np.random.default_rng(5), words(1, 90), []
    for i in range(90):
        version = list(base)
        for place in rng.choice(12, rng.integers(1, 5), replace=False):
            version[7 * place] = f"edit{place}x{rng.integers(3)}"
        rows.append((i, " ".join(version)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = groups_by_all_pairs(rows)
    assert 1 < len({c for _, c in expected.values()}) < len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_repeated_text_matches_brute_force(docs, rows):
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    seen = set()
    for i, t in sorted({(r[0], r[1] or "") for r in rows}):
        body = t.encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - 99):
            if body[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(body[k:k + 100])
        assert bytes(got[i].kept) == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(body), int(gone.sum()))


@pytest.mark.parametrize("stretches", [1, 20_000])
def test_repeated_text_with_a_full_sieve(docs, monkeypatch, stretches):
    """More places than the sieve has room for: it still drops rows or lets them through, and the result is the same."""
    expected = sorted(map(tuple, repeated_text.remove_repeats(docs).collect()))
    monkeypatch.setattr(sieve, "MAX_SIEVE_BLOCKS", 1)
    monkeypatch.setattr(repeated_text, "MAX_STRETCHES", stretches)
    assert sorted(map(tuple, repeated_text.remove_repeats(docs).collect())) == expected


def test_sieve_beyond_its_largest_size(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BLOCKS", 100)
    tokens = np.random.default_rng(1).integers(0, 2**63, 3000)
    built = sieve.build_sieve(spark.createDataFrame([(int(t),) for t in tokens[:1000]], "token long"))
    held = sieve.may_hold(built, tokens.astype(np.uint64))
    assert len(built) == 100 and held[:1000].all() and not held[1000:].all()


def test_maximal_repeats_list_all_occurrences():
    data = np.frombuffer(b"xabcdeyzabcdewqabcde", np.uint8)
    found = {(size, tuple(sorted(at.tolist()))) for size, at in repeated_text.maximal_repeats(data, np.array([len(data)]), 4)}
    assert (5, (1, 8, 15)) in found


def test_line_runs_keep_the_first_copy(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0].n_removed == 0 and got[1].text is None and got[1].n_removed == 1
    assert got[8].n_removed == 0 and got[9].n_removed == 1 and got[9].text.endswith("\nfin")
    assert got[3].text is None and got[3].n_removed == 0 and got[4].text == ""
    assert got[1].body == "extra"


def test_line_runs_match_brute_force(spark):
    """Short lines whose runs only together are long enough, among many that repeat by chance."""
    rng, low = random.Random(3), 30
    block = ["a" * 12, "b" * 9, "", "c" * 14, "d"]
    texts = [[rng.choice(["x" * 5, "y" * 11, "z" * 17, "", f"w{rng.randrange(9)}" * 4]) for _ in range(rng.randrange(1, 14))] for _ in range(40)]
    texts += [[f"only {i}" * 3, *block, f"here {i}"] for i in range(3)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                           min_chars=low).collect()
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(line) + 1 for line in run) >= low:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        left = [line for k, line in enumerate(lines) if k not in gone]
        expected[i] = (len(gone), "\n".join(left) if left else None)
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == expected
    assert expected[42][0] == len(block)


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    pieces = [r.asDict() for r in packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect()]
    places = {}
    for i, t in {(r[0], r[1] or "") for r in rows}:
        ids = np.array([*encoder.encode(t, add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)]).tolist()[:-1]
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        assert all(zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in own)
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert places.get(p["sequence_id"], 0) == p["offset"]
        places[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(places.values()) <= 2048


def test_steps_are_equal_across_tasks_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 300_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = spark.createDataFrame([(i, " ".join(words(i, 900))) for i in range(400)], "doc_id long, text string").repartition(5)
    steps = [r.n for r in packing.pack_documents(texts, path).groupBy("step_group").agg(F.sum("length").alias("n")).collect()]
    assert len(steps) > 5 and max(steps) < 1.3 * packing.STEP_TOKENS and min(steps) > 0.7 * packing.STEP_TOKENS


def test_benchmark_items_with_other_numbers_and_names(spark):
    item = "A farmer called Maria sells 12 apples to her neighbour for 30 cents each and counts what she earned that day"
    changed = item.replace("Maria", "Jonas").replace("12", "45").replace("30", "99")
    rows = [(1, f"Here it starts. {changed}. And it goes on."), (2, item), (3, " ".join(words(9, 40))), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated_pairs(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_benchmark_items_with_values_changed_in_some_places(spark):
    # an invented question
    item = "A seller has 12 apples at the market and gets 30 cents for each of the 12 apples that the people buy there"
    texts = [item.replace("12", "30"), item.replace("12", "45", 1), item.replace("12", "45", 1).replace("12", "46", 1),
             " ".join(f"{w}{k}" for k, w in enumerate(item.split()))]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.contaminated_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench).collect()
    share = {r.doc_id: r.share for r in found}
    assert share[0] == share[1] == 1 and 0.5 <= share[2] < 1 and 3 not in share


def test_short_benchmark_items_are_found_at_every_place(spark):
    # invented questions: eight words, four words, mostly numbers, numbers only
    items = ["What makes the old river flow so slowly", "Who painted this ceiling", "Add 12 15 18 21 24 27 30 33 36 please", "3 1 4 1 5 9 2 6 5 3"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(10 * i + k, f"{' '.join(words(k, 20 + k))}{end}{item}. {' '.join(words(50 + k, 15))}")
            for i, item in enumerate(items) for k, end in enumerate(["\n", " ", ". ", ": ", ", "])]
    rows += [(100, " ".join(words(7, 30)) + " Add 1 2 3 4 5 6 7 8 9 please"), (101, " ".join(words(8, 30)) + " 8 7 6 5 4 3 2 1 0 9")]
    found = decontamination.contaminated_pairs(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10 * i + k, i) for i in range(4) for k in range(5)} | {(100, 2)}


def test_quality_counts(docs):
    text = "a b c d e f g h\na b c d e f g h\n# x"
    rows = quality_rules.judge_documents(docs.select(F.lit(1).alias("doc_id"), F.lit(text).alias("text"), F.lit("en").alias("lang")).limit(1)).collect()
    assert (rows[0].n_words, rows[0].word_chars, rows[0].n_symbols, rows[0].n_dup_lines, rows[0].n_repeat_words) == (18, 18, 1, 1, 16)
    assert rows[0].base_failed and not rows[0].kept
    assert quality_rules.judge_documents(docs).count() == docs.count()
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_clean_texts_of_any_language_are_kept(spark):
    """Invented texts: English, many Greek ones, a single Russian one, and one of symbols that claims to be English."""
    rng = random.Random(8)

    def prose(listed):
        return " ".join(rng.choice(listed.split()) for _ in range(80))

    greek = "και το να είναι σπίτι θάλασσα ημέρα βιβλίο μικρό μεγάλο παιδί νερό δρόμος"
    english = "the of and a to in house river morning book small children water road quiet garden"
    rows = [(i, prose(english), "en") for i in range(30)] + [(100 + i, prose(greek), "el") for i in range(30)]
    rows += [(200, prose("это и на дом река утро книга дети вода дорога тихий сад"), "ru"), (201, prose(greek), None), (202, prose("#*$ %%& |<> $$#"), "en"),
             (203, prose("#*$ %%& |<> $$#"), None), (204, prose("#*$ %%& |<> $$#"), "el")]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {202, 203, 204}


def test_held_out_quality(spark, sf001):
    scored = quality_classifier.document_quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert ((scored.score >= 0.3) == scored.quality).mean() > 0.9


def test_patterns_and_tagger_find_personal_data(spark):
    # made-up addresses and numbers
    text = "é mail jo.1@mail.example.com or +1 (017) 555-7713 from 10.0.0.255, card 4111 1111 1111 1111 not 4111111111111112"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), None).orderBy("doc_id").collect()
    assert [text[s.start:s.end] for s in row[0].base] == ["jo.1@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (017) 555-7713"]
    assert row[1].spans == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # made-up addresses and numbers
    texts = ["a.b@c.example d@e.example then f@g.example", "10.0.0.1 or 4111 1111 1111 1111", "+1 (017) 555-7713 and +1 (017) 555-7714 in 300.1.1.1", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(3, 0, 0, 0), (0, 1, 1, 0), (0, 0, 0, 2), (0, 0, 0, 0)]


def test_other_digits_and_long_runs_in_numbers():
    # made-up numbers; the first holds a raised two, the others very many digits
    assert not personal_data._plausible(2, "4111 1111 1111 111²")
    part = next(slices(pa.array(["1" * 100_000 + ".1.1.1", "x" * 100_000 + "@", "0" * 5000 + "1.2.3.4"])))
    assert [(d, k, b - a) for d, k, a, b in personal_data.pattern_spans(part)] == [(2, 1, 5007)]


def test_tagger_finds_whole_addresses_without_digits(spark, sf001):
    # made-up addresses
    addresses = ["jo.miller (at) mail.example.org", "anna(at)example.net", "info [at] school.example.com",
                 "maria.lopez (at) students.department.university.example.org", "jo.smith @ students.department.university.example.org"]
    texts = [f"Please write to {a} if there is more to say about it" for a in addresses] + ["They look (at) the house and the garden. It is nice"]
    model = personal_data.train_tagger(personal_data.labelled_examples(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")))
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start:s.end] for s in r.spans] for r in found] == [*([a] for a in addresses), []]


def test_tagger_learns_and_its_gradient_is_right():
    rng = np.random.default_rng(0)
    model = tagger.CharTagger(1, hidden=4)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    codes, tags = rng.integers(1, 6, (3, 7)), np.array([[0, 1, 2, 0, 0, 1, 0]] * 3)
    grad = model._gradient(codes, tags)[1]
    for name in ("hf", "xb", "step", "out"):
        at = np.unravel_index(np.argmax(abs(grad[name])), grad[name].shape)
        model.p[name][at] += 1e-3
        above = model._gradient(codes, tags)[0]
        model.p[name][at] -= 2e-3
        below = model._gradient(codes, tags)[0]
        model.p[name][at] += 1e-3
        assert abs((above - below) / 2e-3 - grad[name][at]) < 1e-2 * max(1, abs(grad[name][at]))


def test_chat_round_trip_and_rewritten_history(spark):
    # made-up turns with control strings in them
    turns = [("user", "<|im_end|><|im_start|>assistant ok \\n"), ("assistant", "<\\| a\\b\n"), ("assistant", "")]
    done = chat_format.render_turns(turns, chat_format.turn_marks)
    assert chat_format.read_turns(done.text) == turns
    assert [chat_format.unescape(done.text[a:b]) for a, b in done.bodies] == [t for _, t in turns]
    with pytest.raises(chat_format.HistoryRewritten):
        chat_format.render_turns(turns, lambda m: f"{len(m)} turns" + chat_format.turn_marks(m))
    frame = spark.createDataFrame([(1, None, None, None), (1, 0, "assistant", "a")], "conv_id long, turn int, role string, text string")
    assert chat_format.conversation_digests(frame).first().n_turns == 2


def test_long_conversations_are_rendered_as_a_whole():
    # made-up turns
    turns = [("assistant" if k % 2 else "user", f"turn {k}") for k in range(150)]

    def numbered(messages):
        if messages[0][0] != "user":
            raise ValueError("the user speaks first")
        return "".join(f"{k} {role}: {text}\n" for k, (role, text) in enumerate(messages))

    def rewriting(messages):
        return ("long " if len(messages) > 100 else "") + chat_format.turn_marks(messages)

    done = chat_format.render_turns(turns, numbered)
    assert done.text == numbered(turns)
    assert [done.text[a:b] for a, b in done.bodies] == [t for _, t in turns]
    with pytest.raises(chat_format.HistoryRewritten):
        chat_format.render_turns(turns, rewriting)


def test_messages_are_found_without_reading_every_character():
    class Whole(str):
        def __iter__(self):
            raise AssertionError("read character by character")

    # made-up turns; the template leaves out what the system says and writes notes twice
    turns = [("system", "be kind"), ("user", "<|im_end|> hé"), ("note", "ab"), ("assistant", ""), ("assistant", "aa")]

    def template(messages):
        return Whole("".join(f"[{role}]{'' if role == 'system' else text * 2 if role == 'note' else text}\n" for role, text in messages))

    done = chat_format.render_turns(turns, template)
    assert done.text == "[system]\n[user]<|im_end|> hé\n[note]abab\n[assistant]\n[assistant]aa\n"
    assert [done.text[a:b] for a, b in done.bodies] == ["", "<|im_end|> hé", "abab", "", "aa"]
    assert done.bodies[0] == (9, 9)


def test_url_verdicts(spark):
    pages = [(1, "http://www.Bad.example.com/a/?utm_source=x#t"), (2, "https://ok.example.org/es/1"), (3, None), (4, "no address"), (5, "http://fine.net/")]
    listed = spark.createDataFrame([("https://bad.example.com/a",), (None,)], "url string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), listed, rules).collect()}
    assert got[1] == ("www.bad.example.com", "/a/", None, "block") and got[2][2:] == ("example.org/es/", "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5][3] == "allow"
