import random

import numpy as np
import pytest

from leadlake.llm import minhash


def brute(texts):
    """Set sizes and groups by comparing all pairs of sets."""
    sets = []
    for t in texts:
        w = [x for x in (t or "").lower().replace("\n", " ").split(" ") if x]
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [256, 6])
def test_matches_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    pick = random.Random(7)
    texts = [None, "", "  ", "one", "One", "one two", "one\ntwo", "two one", "é É", "é É", "a a a a", "a a"]
    shared = [f"s{i}" for i in range(40)]
    for size in (1, 2, 3, 40):
        base = [f"w{pick.randrange(500)}" for _ in range(150)]
        texts += [edited(pick, base, pick.randrange(14)) for _ in range(size)]
        texts.append(" ".join(base[:100] + shared))
    texts += texts[12:16] + [" ".join(f"v{i}" for i in range(30_000))] * 2
    rows = minhash.near_copies(documents(texts, component_id=["x"] * len(texts))).collect()
    want = brute([t if t is None or len(t) < 10 ** 5 else "long text" for t in texts])
    want |= {len(texts) - 2: (29_999, len(texts) - 2, True), len(texts) - 1: (29_999, len(texts) - 2, False)}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == want and len(rows) == len(texts)


def test_signature_estimates_similarity():
    pick = np.random.default_rng(1)
    both = pick.integers(0, 1 << 63, 800).astype(np.uint64)
    one, other = (np.unique(np.concatenate([both, pick.integers(0, 1 << 63, 100).astype(np.uint64)])) for _ in range(2))
    same = np.mean([(minhash.signature(one + i) == minhash.signature(other + i)).mean() for i in np.arange(20, dtype=np.uint64)])
    assert abs(same - 0.8) < 0.03


def test_pages_of_one_template_are_not_searched_again(documents, monkeypatch):
    """Pages that share seven tenths of their word pairs, but nothing of the rest, link with nothing."""
    monkeypatch.setattr(minhash, "BLOCK", 8)
    template = " ".join(f"t{i}" for i in range(141))
    searched = []
    links = minhash._links
    monkeypatch.setattr(minhash, "_links", lambda docs, blocks: searched.append(blocks.count()) or links(docs, blocks))
    rows = minhash.near_copies(documents([template + " " + " ".join(f"p{n}x{i}" for i in range(30)) for n in range(60)])).collect()
    assert all(r.kept for r in rows) and searched[1:] == [0]


def test_empty_table_and_repeated_ids(documents, spark):
    assert minhash.near_copies(documents(["x"]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (4, "c d"), (5, "c d"), (5, "c d")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in minhash.near_copies(docs).collect()) == [
        ("4", "4", True), ("5", "4", False), ("5", "4", False), ("5", "4", False), ("None", "None", True)]
