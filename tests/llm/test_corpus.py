"""Corpus operators against brute force, exact round trips and other libraries.

All texts here are made up for the tests.
"""

import contextlib
import hashlib
import io
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from adpulse.llm import (bpe, exact, jaccard, language, licenses, mixture, quality, repeats, surrogates,
                         vectors)
from adpulse.llm.components import connected_components
from adpulse.llm.notices import TEXTS

WORDS = [a + b for a in ("ka", "lo", "mi", "Tu", "é", "x") for b in ("ra", "n", "so.", "p,", "ß", "9")]


def invented(seed: int = 5) -> list[tuple]:
    """Rows (doc_id, text, source) with copies, near copies, shared passages and odd cases."""
    rnd, rows = random.Random(seed), []
    passage = " ".join(rnd.choices(WORDS, k=20))
    base = rnd.choices(WORDS, k=120)
    for i in range(60):
        words = rnd.choices(WORDS, k=rnd.choice((1, 2, 4, 13, 40, 90)))
        if i % 4 == 0:
            words = list(base)
            for _ in range(i // 8):
                words[rnd.randrange(120)] = rnd.choice(WORDS)
        rows.append((i, " ".join(words) + (f" {passage}\n" if i % 5 == 0 else ""), "s1"))
    rows += [(70, None, None), (71, "", "s2"), (72, " \t\n", "s2"), (73, rows[3][1], "s1"),
             (74, rows[3][1].replace(" ", "  "), "s1"), (75, "word " * 3000, "s2"), (76, "a" * 5000, None),
             (8, rows[8][1], "s1"), (None, rows[3][1], "s1"), (None, "alone", "s1")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "clash", 1.5) for row in invented()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, score double").repartition(3)


def sets(text: str, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_bpe_equals_the_library_and_decodes_back(spark, docs):
    ranks = bpe.codec(bpe.vocabulary_path()).ranks
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs)).collect()
    want = sorted((other.encode_ordinary(text or ""), (text or "").encode()) for _, text, _ in invented())
    assert sorted((r.ids, bytes(r.decoded)) for r in rows) == want


def test_bpe_on_odd_characters():
    codec = bpe.codec(bpe.vocabulary_path())
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rnd = random.Random(1)
    for size in (3, 50, 2000):
        text = "".join(chr(rnd.choice((32, 10, 97, 101, 0x85, 0x3000, rnd.randrange(33, 0xD000)))) for _ in range(size))
        ids, offsets = codec.encode([text, ""])
        assert ids.tolist() == other.encode_ordinary(text) and offsets.tolist() == [0, len(ids), len(ids)]


def test_exact_groups(docs):
    groups: dict[str, list] = {}
    for i, text, _ in invented():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    found = exact.exact_groups(docs).collect()
    assert len(found) == len(invented())
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_text[row.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), row.doc_id == keep)
    left = exact.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_trie_spills_by_subtree():
    rnd = random.Random(2)
    keys = [bytes(rnd.choices(b"abc", k=rnd.randrange(0, 9))) for _ in range(3000)]
    trie = exact.OwnerTrie(limit=20_000)
    for owner, key in enumerate(keys):
        trie.add(key, owner)
    assert trie.files
    assert sorted(trie.entries()) == sorted((k, keys.index(k), keys.count(k)) for k in set(keys))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, width, percent):
    rows = [(i, sets(t, width)) for i, t, _ in invented() if i is not None]
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = jaccard.similar_groups(docs, width, percent).collect()
    assert len(found) == len(invented())
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == set(label.items())
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_similar_documents_that_meet_around_another_one(spark, monkeypatch):
    """Short texts share empty segments, so families of near copies meet strangers; all words are made up."""
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    rnd, rows = random.Random(5), []
    for _ in range(60):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.randrange(12, 70))]
        for _ in range(6):
            copy = list(words)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(len(copy))] = "other"
            rows.append((len(rows), " ".join(copy[rnd.randrange(4):])))
    shingles = [sets(text, 5) for _, text in rows]
    label = [i for i, _ in rows]
    for _ in range(6):
        for family in range(0, len(rows), 6):
            for i in range(family, family + 6):
                for j in range(family, family + 6):
                    if 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j]):
                        label[i] = label[j] = min(label[i], label[j])
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
    assert len(set(label)) < len(rows)


@pytest.mark.parametrize("small_pairs,cells,times", [(1_000_000, 1 << 26, 2), (0, 64, 3)])
def test_similar_groups_move_few_sets_and_no_texts(spark, docs, monkeypatch, tmp_path, small_pairs, cells, times):
    """Shuffles carry the sets of centres, those of other documents and, with very many pairs, these once more."""
    docs.write.parquet(str(tmp_path / "docs"))
    docs, plans = spark.read.parquet(str(tmp_path / "docs")), {}
    want = sorted(map(str, jaccard.similar_groups(docs, 3, 90).collect()))

    def explained(session, rows, name, stored=jaccard.stored):
        with contextlib.redirect_stdout(io.StringIO()) as out:
            rows.explain("formatted")
        plans[name] = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", out.getvalue())
        return stored(session, rows, name)

    monkeypatch.setattr(jaccard, "stored", explained)
    monkeypatch.setattr(jaccard, "_SMALL_PAIRS", small_pairs, raising=False)
    monkeypatch.setattr(jaccard, "MARKED_CELLS", cells, raising=False)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, jaccard.similar_groups(docs, 3, 90).collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert not [x for plan in plans.values() for x in plan if re.search(r"\btext#", x)]
    assert sum(len(re.findall(r"\b(?:x|y|shingles)#", x)) for x in plans["compared"]) == times


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 70), (80, 80), (90, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_repeats(docs):
    rows = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in invented()]
    first: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - 12) if i is not None else ():
            key = tuple(words[k:k + 13])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, words in rows:
        cut = set()
        for k in range(len(words) - 12) if i is not None else ():
            if first[tuple(words[k:k + 13])] < i:
                cut |= set(range(k, k + 13))
        want.append((-1 if i is None else i, len(words), " ".join(w for k, w in enumerate(words) if k not in cut)))
    found = repeats.cut_repeats(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.kept_text) for r in found) == sorted(want)


def test_vector_groups(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(6, 16))
    rows = [(i, (base[i % 6] * (1 + i) + random_.normal(size=16) * 0.12 * (1 + i)).tolist()) for i in range(90)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0] * 8), (104, [2.0] * 8),
             (105, [None] + [1.0] * 15)]
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows[:90]])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(90)
    for _ in range(90):
        label = np.minimum(label, np.where(linked, label, 999).min(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.vector_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert linked.any() and len(found) == len(rows)
    for i in range(90):
        assert found[i] == (linked[i].sum(), label[i], label[i] == i)
    assert found[103][:2] == (1, 103) and found[104][:2] == (1, 103)
    assert all(found[i] == (0, i, True) for i in (100, 101, 102, 105))


def test_quality_on_held_out_labels(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = quality.score_documents(spark, data).filter("held_out")
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.93


def test_mixture_meets_weights(docs, spark):
    rows = [(i, "w " * 10, "en" if i % 4 else "de", f"s{i % 3}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixture.mix_sources(table, levels, {("en",): 1.0, ("de",): 1.0}, share=0.6)
    used = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("uses").alias("n")).collect()}
    assert used["de"] == 100 and 140 <= used["en"] <= 143
    assert mixture.mix_sources(docs, {"source": F.col("source")}, {}).select(docs.columns).count() > 0


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["part", "whole", "cut", "uses", "tokens", "bucket", "place", "a.b"]
    table = spark.createDataFrame([(i, "w w", "s", *range(8)) for i in range(20)],
                                  ["doc_id", "text", "source", *names])
    mixed = mixture.mix_sources(table, {"source": F.col("source")}, {}, share=0.5)
    assert mixed.columns == ["doc_id", "text", "source", "part", "whole", "cut", "tokens", "bucket", "place", "a.b", "uses"]
    assert {(r.part, r.whole, r.cut, r.uses) for r in mixed.collect()} == {(0, 1, 2, 1)}


def test_bpe_forgets_chunks_but_stays_right(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 5_000)
    codec = bpe.Codec(bpe.vocabulary_path())
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for k in range(8):
        texts = [f"{k} " + " ".join(f"a{k}b{j}" for j in range(30)), "\u4e2d\u6587" * 90, "x" * 300 + f" {k} " + "y" * 80]
        ids, offsets = codec.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(map(other.encode_ordinary, texts))
        assert len(codec.known) < 100 and len(codec.ends) == len(codec.known) + 1


def test_licenses(spark):
    rows = [(1, "x y z\nReleased under the MIT License.\nmore words"), (2, "the license of the work"), (3, None),
            (4, "a b c " * 50 + licenses.NOTICES["GPL-3.0-only"] + " d e" * 30), (5, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (4, "GPL-3.0-only")}


def test_licenses_of_all_lengths(spark):
    rows = [(k, "some words first " * (k % 7) + text + " and more of the text" * 9) for k, (_, text) in enumerate(TEXTS)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(TEXTS)]


def test_language_scores_prefer_the_target(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:18] if i % 2 else WORDS[18:], k=50)), bool(i % 2))
            for i in range(80)] + [(90, None, False), (91, "", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.loss_difference for r in language.score(table, language.train(table)).collect()}
    assert max(found[i] for i in range(1, 80, 2)) < min(found[i] for i in range(0, 80, 2))
    assert found[90] is None and found[91] is None


def test_language_scores_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(language, "PART_BYTES", 20_000)
    rnd = random.Random(3)
    rows = [(i, " ".join(f"w{int(rnd.paretovariate(0.3)) % 9000}" for _ in range(60)), i % 3 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)
    models = language.train(table)
    new = [(1000, "w1 unseen w1 w2", False)]
    seen = [Counter(), Counter()]
    for _, text, target in rows:
        words = text.split()
        for counts in seen if target else seen[1:]:
            counts.update([*words, *(("after", w) for w in [None, *words[:-1]]), *zip([None, *words], words)])
    size = 1 + sum(isinstance(key, str) for key in seen[1])
    totals = [sum(n for key, n in counts.items() if isinstance(key, str)) for counts in seen]

    def loss(words: list, k: int) -> float:
        return -sum(math.log((seen[k][a, b] + 20 * (seen[k][b] + 1) / (totals[k] + size)) / (seen[k]["after", a] + 20))
                    for a, b in zip([None, *words], words)) / len(words)

    found = language.score(table.union(spark.createDataFrame(new, table.schema)), models).collect()
    expected = {i: loss(text.split(), 0) - loss(text.split(), 1) for i, text, _ in rows + new}
    assert {r.doc_id: r.loss_difference for r in found} == pytest.approx(expected, abs=1e-9)


def test_surrogates_of_other_spellings(spark):
    # All people, numbers and keys here are made up for the test.
    rows = ["Jo.Doe@x.com", "jo.doe@x.com", "JO.DOE@X.COM", "jo.roe@x.com",
            "+493012345678", "+49 30 12345678", "+49 30 12345679", "0a1b" * 16, "0A1B" * 16, "AKIA" + "Q7" * 8,
            "Mr Ana de la Cruz de la Vega de la Torre"]
    found = surrogates.replace_personal_data(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "key").collect()
    text = [r.text for r in sorted(found)]
    assert text[0] == text[1] == text[2] != text[3]
    assert text[5].startswith("+49 ") and text[4] == text[5].replace(" ", "") != text[6].replace(" ", "")
    assert len(text[7]) == 64 and text[7] == text[8].lower() != rows[7]
    assert text[9].startswith("AKIA") and len(text[9]) == 20 and text[9] != rows[9]
    assert not {"Ana", "Cruz", "Vega", "Torre"} & set(text[10].split())


def test_surrogates(spark):
    card, mail = "4929348385146306", "jo.34@mail7.example.com"
    rows = [(1, f"Call +1 (017) 555-7713 or {mail}, card {card}."), (2, f"{mail} at 97.51.17.173. Frau Keller"),
            (3, None), (4, "nothing here"), (None, f"card {card}"), (5, "Mr. Keller 4929348385146307")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    text = {r.doc_id: r.text for r in found}
    assert len(found) == 6 and text[3] is None and text[4] == "nothing here"
    everything = " ".join(t for t in text.values() if t)
    for secret in (card, "jo.34", "555-7713", "97.51", "Keller"):
        assert secret not in everything
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or (\w+@example\.org), card (\d{16})\.", text[1])
    assert text[1].split(" or ")[1].split(",")[0] == text[2].split(" ")[0]
    assert text[None][5:] == text[1][-17:-1] != text[5][-16:]


def test_surrogates_keep_case_and_grouping(spark):
    # All numbers and tokens here are made up for the test.
    token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    forms = {token.upper(): r"[0-9A-F]{40}", token: r"[0-9a-f]{40}", "555-123-4567": r"\d{3}-\d{3}-\d{4}",
             "+49 30 1234567": r"\+49 \d\d \d{7}", "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}",
             "(555) 123-4567": r"\(\d{3}\) \d{3}-\d{4}", "+493012345678": r"\+\d{12}", "030 1234567": r"\d{3} \d{7}",
             "4929 3483 8514 6306": r"\d{4}( \d{4}){3}", "4929-3483-8514-6306": r"\d{4}(-\d{4}){3}",
             "4929348385146306": r"\d{16}", "3782 822463 10005": r"\d{4} \d{6} \d{5}"}
    rows = [(k, f"a {entity}, b") for k, entity in enumerate(forms)] + [(99, "in 2024 10 20 30, 1.5 and 12-10-2024")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    text = {r.doc_id: r.text[2:-3] for r in found if r.doc_id < 99}
    for k, (entity, form) in enumerate(forms.items()):
        assert re.fullmatch(form, text[k]) and text[k] != entity, (entity, text[k])
    assert text[0].lower() == text[1] and len({re.sub(r"\D", "", text[k]) for k in (8, 9, 10)}) == 1
    assert [r.n_replaced for r in found if r.doc_id == 99] == [0]


def test_surrogates_follow_a_name_through_a_text(spark):
    # The people are invented.
    rows = [(1, "Mr Keller met Mr. Keller. Frau Anna Keller left; Keller and Anna stayed, Kellerei too."),
            (2, "Keller alone"), (3, "Herr Jan van der Berg-Ott, then Berg-Ott."), (4, "Госпожа Иванова. Иванова")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    text = {r.doc_id: r.text for r in found}
    match = re.fullmatch(r"Mr (\w+) met Mr\. \1\. Frau (\w+) \1 left; \1 and \2 stayed, Kellerei too\.", text[1])
    assert match and not {"Keller", "Anna"} & set(match.groups())
    assert text[2] == "Keller alone" and {r.doc_id: r.n_replaced for r in found} == {1: 5, 2: 0, 3: 2, 4: 2}
    assert re.fullmatch(r"Herr (?!Jan)\w+ van der (?!Berg)(\w+), then \1\.", text[3])
    assert re.fullmatch(r"Госпожа (?!Иванова)(\w+ова)\. \1", text[4])


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    for result in (exact.exact_groups(none), jaccard.similar_groups(none), repeats.cut_repeats(none),
                   bpe.encode(none), licenses.scan_licenses(none), surrogates.replace_personal_data(none, "k"),
                   mixture.mix_sources(none, {"source": F.col("source")}, {}),
                   vectors.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")),
                   language.score(none, language.train(none.withColumn("target", F.lit(True)))),
                   quality.score(none, quality.fit([], np.empty(0)))):
        assert result.count() == 0


def test_work_space_of_the_quality_scores_is_bounded():
    batch = pa.RecordBatch.from_pydict({"text": ["good text " * 200] * 2000, "label": [1] * 2000})
    tracemalloc.start()
    try:
        assert sum(len(rows) for rows in quality._features([batch])) == 2000
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
