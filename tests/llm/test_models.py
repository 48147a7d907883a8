"""Language, quality and corpus scores: held-out accuracy and hand-written counts."""

import math
from collections import Counter

import numpy as np
import pytest

from leadlake.llm import language, quality, queries, scoring
from leadlake.llm.ppm import ByteContexts, windows
from leadlake.sources.landed import read_table
from pyspark.sql import functions as F


def test_language_of_held_out_documents(spark, sf01):
    rows = (queries.languages(spark, sf01).join(read_table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
            .where("held_out").collect())
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(documents):
    docs = documents(["the cat", "der Hund", None, "", "12 !?", "zzz", "the dog"], lang=["en", "de", "en", "en", None, None, "en"])
    model = language.train(docs)
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert model.languages == ["de", "en"] and rows[5].lang_pred in model.languages
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_rare_language_keeps_its_words(documents, monkeypatch):
    monkeypatch.setattr(language, "DOCUMENTS", 50)
    monkeypatch.setattr(language, "WORDS", 6)
    texts = ["the cat and the dog ran home"] * 400 + ["el gato y el perro"] * 2
    docs = documents(texts, lang=["en"] * 400 + ["es"] * 2)
    model = language.train(docs)
    assert model.languages == ["en", "es"] and {"gato", "perro", "the"} <= set(model.words)
    rows = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert rows == {i: "en" if i < 400 else "es" for i in range(402)}


def test_quality_of_held_out_documents(spark, sf01):
    rows = (queries.quality_scores(spark, sf01).where("held_out")
            .join(read_table(spark, sf01, "labels").select("doc_id", "quality"), "doc_id").collect())
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_quality_slopes_match_differences():
    network, text = quality.ByteNetwork(), "Some words, 123 " * 40
    slopes = [np.zeros_like(p) for p in (network.taps, network.shift, network.weights, network.bias)]
    network._add_slopes(slopes, text, 1)
    for part, slope in zip((network.taps, network.shift, network.weights, network.bias), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        part[at] += 1e-2
        up = -math.log(network.score(text))
        part[at] -= 2e-2
        down = -math.log(network.score(text))
        part[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(slope[at], rel=0.05, abs=1e-3)


def test_quality_of_odd_texts(documents):
    rows = quality.score(documents([None, "", "a", "b" * 3000]), quality.ByteNetwork()).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows) and rows[0].score == rows[1].score


def test_byte_contexts_follow_their_definition():
    lesson = ["abracadabra abracadabra", "cab bad", "é"]
    model = ByteContexts(*windows(lesson))
    fours = Counter(t.encode()[i:i + 4] for t in lesson for i in range(len(t.encode()) - 3))

    def one(before: bytes, byte: int) -> float:
        p, excluded = 1.0, set()
        for order in range(3, -1, -1):
            context = before[len(before) - order:] if order else b""
            if len(before) < order:
                continue
            seen = Counter()
            for run, n in fours.items():
                if run[3 - order:3] == context and run[3] not in excluded:
                    seen[run[3]] += n
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if byte in seen:
                return p * seen[byte] / total
            p *= len(seen) / total
            excluded |= set(seen)
        return p / (256 - len(excluded))

    for text in (b"abra cab", b"zebra", b"", b"\xc3\xa9a", b"aaaaaaa bad cadabra"):
        want = sum(math.log10(one(text[max(0, i - 3):i], text[i])) for i in range(len(text)))
        assert model.log10(text)[0] == pytest.approx(want, abs=1e-4)
    assert sum(10 ** model.log10(b"abra" + bytes([b]))[0] for b in range(256)) == pytest.approx(10 ** model.log10(b"abra")[0], rel=1e-4)


@pytest.mark.parametrize("frequent", [2, 1000])
def test_corpus_scores_by_hand(documents, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    texts = ["the cat the", None, "The dog zz", "", "x" * 100, "the cat the"]
    rows = {r.doc_id: r for r in scoring.score(documents(texts), F.col("doc_id") != 2).collect()}
    count = Counter(w for i, t in enumerate(texts) if i != 2 for w in [*(t or "").lower().split(), None])
    total = sum(count.values())
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), None]
        want = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(want) and (r.score < 0) == bool(t)
    assert scoring.score(documents(["a"]).limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("kept", [0, 3])
def test_rare_byte_contexts_count_in_full(documents, monkeypatch, kept):
    texts = ["abracadabra abracadabra", "cab bad", "é", "zebra abrak", "abra!", "", None]

    def scores():
        return [r.score for r in scoring.score(documents(texts), F.col("doc_id") < 3).orderBy("doc_id").collect()]

    whole = scores()
    monkeypatch.setattr(scoring, "CONTEXTS", kept)
    assert scores() == pytest.approx(whole, abs=1e-4)
