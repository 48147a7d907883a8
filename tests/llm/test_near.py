import random

import numpy as np
import pytest

from leadlake.llm import near, overlap
from leadlake.operators.components import connected_components


def brute(texts):
    """Shingle counts and components by comparing all pairs of sets."""
    sets = []
    for t in texts:
        w = (t or "").lower().split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [256, 6])
def test_matches_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    pick = random.Random(7)
    texts = [None, "", "  ", "one two", "One TWO", "one two three", "é É", "é É"]
    shared = [f"s{i}" for i in range(40)]
    for size in (1, 2, 3, 25):
        base = [f"w{pick.randrange(500)}" for _ in range(150)]
        texts += [edited(pick, base, pick.randrange(5)) for _ in range(size)]
        texts.append(" ".join(base[:100] + shared))
    texts += texts[8:12]
    rows = near.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute(texts) and len(rows) == len(texts)


def test_search_finds_all_groups():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 60, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[pick.random(200) < 0.95], pick.integers(0, 1 << 60, pick.integers(0, 20)).astype(np.uint64)]))
            for _ in range(40)]
    similar = {(i, j) for i in range(40) for j in range(i) if
               100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    found = overlap.links(sets, list(range(40)))
    assert {(max(p), min(p)) for p in found} <= similar

    def groups(pairs):
        root = list(range(40))
        for _ in range(40):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(found) == groups(similar)


@pytest.mark.parametrize("pages", [60, 120])
def test_pages_of_one_template_are_not_searched_again(documents, monkeypatch, pages):
    """Pages that share two thirds of their shingles, but nothing of the rest, link with nothing."""
    monkeypatch.setattr(near, "BLOCK", 8)
    template, searched, connected = " ".join(f"t{i}" for i in range(140)), [], near._connected
    monkeypatch.setattr(near, "_connected", lambda docs, blocks: searched.append(blocks.count()) or connected(docs, blocks))
    rows = near.near_duplicates(documents([template + " " + " ".join(f"p{n}x{i}" for i in range(24)) for n in range(pages)])).collect()
    assert all(r.component_id == r.doc_id for r in rows) and searched[1:] == [0]


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (100, 95), (7, 7), (200, 200), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 61)}, 90: 90, 95: 90, 100: 90, 200: 200}
    assert len(rows) == 64


def test_empty_table_and_repeated_ids(documents, spark):
    assert near.near_duplicates(documents(["x"]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (4, "c d"), (5, "c d"), (5, "c d")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in near.near_duplicates(docs).collect()) == [
        ("4", "4"), ("5", "4"), ("5", "4"), ("5", "4"), ("None", "None")]
