import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadlake.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(texts):
    """Counts and groups from both tokenizers' own libraries, comparing all pairs of tokens."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte = {i: t for t, i in alignment.byte_tokens(FILES[0]).items()}
    found = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        raw = ([byte[i] for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                                           else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or not b"".join(raw[0]) == b"".join(raw[1]) == b" " + text.encode():
            found.append((0, 0, [], []))
            continue
        spans = []
        for side, tokens in zip(ids, raw):
            at, side_spans = 0, []
            for i, t in zip(side, tokens):
                side_spans.append((at, at := at + len(t), i))
            spans.append(side_spans)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for high in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans))
            low = high
        found.append((len(ids[0]), len(ids[1]), groups, links))
    documents = Counter(pair for *_, links in found for pair in set(links))
    highest = {}
    for (x, _), n in documents.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(n_a, n_b, len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links),
             sum(documents[p] for p in links), ";".join(groups)) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("at_once, most", [(1 << 20, 1 << 16), (60, 3)])
def test_matches_brute_force(documents, monkeypatch, at_once, most):
    monkeypatch.setattr(alignment, "AT_ONCE", at_once)
    monkeypatch.setattr(alignment, "DOCUMENTS", most)
    pick = random.Random(3)
    words = "the of and unbelievably tokenization über naïve 漢字 🎉 2024 don't , . x\ty \n".split(" ")
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces ", "\n", "<|endoftext|> <s> </s> <unk>", "▁", "a▁b", "\x00", "é", "the", "the", "the " * 500]
    rows = alignment.align(documents(texts, n_a=["x"] * len(texts)), *FILES).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(brute(texts))) and len(rows) == len(texts)


def test_long_text_and_digests(documents):
    long = "the quick brown fox " * 20_000
    rows = {r.doc_id: r for r in alignment.align(documents([long, long, ""]), *FILES, digests=True).collect()}
    assert rows[0].n_links == rows[0].n_best == rows[0].count_sum // 2 >= 80_000 and rows[0][1:] == rows[1][1:]
    assert len(rows[0].groups) == 64 and rows[2].groups == ""


def test_empty_table(documents):
    assert alignment.align(documents(["x"]).limit(0), *FILES).count() == 0
