"""Token counts, source divergence and filter audits against other libraries and brute force.

All texts and labels here are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from adpulse.llm import divergence, filter_audit, token_counts

WORDS = ["Ab", "ab", "ab,", "(ab)", "cD", "é", "É-ab", "x1y", "12", "zz", "#q", "tail", "ça", "THE", "the", "l'eau"]


def rows() -> list[tuple]:
    """Rows (doc_id, text, lang, source) with copies, nulls, long texts and repeated rows."""
    rnd, out = random.Random(4), []
    for i in range(90):
        text = " ".join(rnd.choices(WORDS[:rnd.randrange(3, 17)], k=rnd.choice((0, 3, 49, 50, 80))))
        out.append((i, text, rnd.choice(("en", "fr")), rnd.choice(("s1", "s1", "s2", "s3"))))
    out += [(100, None, None, None), (101, "", "de", ""), (102, out[3][1], "en", "s2"), (7, *out[7][1:]),
            (103, "word " * 4000, "en", "s1"), (104, "a" * 9000, "en", None), (105, "ab cd　<|endoftext|>\x1c", "en", "s3"),
            (106, out[3][1], "en", "s3"), (None, "No id here", "en", "s2")]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    made = [(*row, "clash", 1, 2) for row in rows()]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, "
                                       "part string, n long, term long").repartition(3)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    want = sorted(((i is None, i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                  for i, t, *_ in rows())
    found = [((r.doc_id is None, r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()]
    assert sorted(found) == want


def test_token_counts_forget_pieces_but_stay_right(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    text = " ".join(f"w{k}x{k * k}" for k in range(3000)) + "!" * 3000
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    monkeypatch.setattr(token_counts, "KNOWN_BYTES", 20_000)
    monkeypatch.setattr(token_counts, "_LONG_TEXT", 5_000)
    counter = token_counts.TokenCounter(path)
    assert counter.count(text) == want and len(counter.known) < 200


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def divergences(min_docs: int, top: int) -> set[tuple]:
    """The divergence rows, worked out from the definition over plain lists."""
    uses, holders, groups = Counter(), Counter(), set()
    for _, text, lang, source in rows():
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups.add((lang, source))
        uses.update((lang, source, t) for t in terms)
        holders.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (where, t), n in holders.items() if where == lang and n >= min_docs]
        sources = [s for where, s in groups if where == lang]
        counts = {s: [uses[lang, s, t] for t in kept] for s in sources}
        counts[None] = [sum(column) for column in zip(*(counts[s] for s in sources))]
        share = {s: [1 + 10**9 * (n + 5) // (sum(c) + 5 * len(kept)) for n in c] for s, c in counts.items()}
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(share[s], share[o])), o) for o in sources if o != s]
            more = [(q - p, t) for p, q, t, n in zip(share[s], share[None], kept, counts[s]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("min_docs,top", [(1, 50), (9, 2), (25, 50), (500, 50)])
def test_source_divergence(docs, monkeypatch, min_docs, top):
    monkeypatch.setattr(divergence, "_CELLS", 7)
    found = divergence.source_divergence(docs, min_docs, top).collect()
    want = divergences(min_docs, top)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def failures(row: tuple, earlier: list[tuple]) -> str:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text),
             any((other[1] or "") == text for other in earlier))
    return "".join(name for name, failed in zip("ABCDE", tests) if failed)


def test_filter_audit(spark, docs):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 107, 2)}
    table = spark.createDataFrame([(i, int(q), int(t), "clash") for i, (q, t) in labels.items()] + [(None, 1, 1, "")],
                                  "doc_id long, quality int, toxic int, part string")
    ordered, parts = sorted(rows(), key=lambda r: (r[0] is None, r[0])), {}
    for k, row in enumerate(ordered):
        parts.setdefault(row[3] or "", []).append((failures(row, ordered[:k]), *labels.get(row[0], (False, False))))
    want = set()
    for part, judged in parts.items():
        gone = Counter()
        steps = []
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                at = [j for j in judged if name in j[0] and not set(order[:step - 1]) & set(j[0])]
                gone[name] += len(at)
                steps.append(("".join(order), step, sum(not set(order[:step]) & set(j[0]) for j in judged), len(at),
                              sum(name in j[0] for j in judged) - len(at), sum(name == j[0] for j in judged),
                              sum(j[1] for j in at), sum(j[2] for j in at)))
        want |= {(part, *s, gone[s[0][s[1] - 1]]) for s in steps}
    found = filter_audit.audit_filters(docs, table).collect()
    assert len(found) == 600 * len(parts) and set(map(tuple, found)) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert token_counts.count_tokens(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
