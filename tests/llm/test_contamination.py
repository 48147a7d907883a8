import random

import numpy as np

from leadlake.llm import contamination
from leadlake.llm.fm_index import FMIndex


def brute(text, items, window=13):
    """Word spans and items by comparing every position with every window."""
    have = contamination.words(text or "")
    hit, found = set(), set()
    for item, t in items:
        want = contamination.words(t or "")
        n = min(window, len(want))
        for i in range(len(want) - n + 1 if want else 0):
            for j in range(len(have) - n + 1):
                if have[j:j + n] == want[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add("" if item is None else str(item))
    return len(have), sorted(hit), sorted(found)


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(2)
    for n in (0, 1, 2, 40, 300):
        words = pick.integers(0, 4, n)
        index = FMIndex(words)
        for size in (1, 2, 5):
            phrases = pick.integers(1, 5, (30, size))
            low, high = index.search(phrases)
            for p, a, b in zip(phrases, low, high):
                want = [i for i in range(n - size + 1) if (words[i:i + size] == p).all()]
                assert sorted(index.locate(np.arange(a, b))) == want


def test_matches_brute_force(documents, spark):
    pick = random.Random(3)
    word = ["alpha", "Beta", "gamma", "delta", "éta", "9"]
    text = lambda n: " ".join(pick.choice(word) for _ in range(n))
    items = [(f"i{k}", text(pick.choice([3, 5, 13, 20, 30]))) for k in range(12)] + [("no", None), (None, "!?"), ("i0", "zz")]
    filler = lambda: " ".join(f"w{pick.randrange(99)}" for _ in range(15))
    texts = [None, "", "--", "zz", "ZZ zz"] + [
        f"{filler()} {pick.choice(items)[1]}, {text(9)} {filler()}\n{pick.choice(items)[1]}" for _ in range(40)]
    texts += [texts[-1], items[5][1].upper().replace("É", "é")]
    got = contamination.find_passages(documents(texts), spark.createDataFrame(items, "item_id string, text string"))
    for r in got.collect():
        covered = [i for s in r.spans for i in range(s.start, s.end)]
        assert (r.n_words, covered, r.items) == brute(texts[r.doc_id], items)


def test_item_zero_is_not_an_item_without_id(documents, spark):
    items = [(0, "alpha beta gamma"), (None, "delta alpha"), (7, "gamma")]
    texts = ["alpha beta gamma", "delta alpha", "gamma delta alpha beta gamma"]
    got = contamination.find_passages(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.items for r in got.collect()} == {0: ["0", "7"], 1: [""], 2: ["", "0", "7"]}
    assert all(r.items == brute(texts[r.doc_id], items)[2] for r in got.collect())


def test_rule_and_empty_tables(documents, spark):
    passage = " ".join(f"q{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([passage + " x" * 247, passage + " x" * 248, "x"])
    rows = contamination.find_passages(docs, benchmark).select("doc_id", contamination.contaminated()).collect()
    assert {r[0]: r[1] for r in rows} == {0: True, 1: False, 2: False}
    assert contamination.find_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0
    assert contamination.find_passages(docs.limit(0), benchmark).count() == 0
