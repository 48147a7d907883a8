import hashlib
import os
import random

import pytest
import tiktoken

from leadlake.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", None, "   ", "a", "don't 've'RE\r\n\t x", "日本語テキスト😀👩‍👩‍👧", "x\x1cy ٣ ⅷ²  ", "the the",
       "the the", "a" * 5000, " " * 700 + "x", "\x00\x01 é" * 90, "Überprüfung naïveté " * 400]


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS) as f:
        return bpe.Vocabulary.parse(f.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT.pattern, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def test_ids_match_the_reference_and_decode_to_the_text(documents, reference):
    rows = bpe.encode(documents(ODD), RANKS, digests=True).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        want = reference.encode_ordinary(ODD[r.doc_id] or "")
        assert r.ids == want and r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(documents, spark):
    assert bpe.encode(documents(["x"]).limit(0), RANKS).count() == 0


def test_table_survives_appends_and_edits(vocabulary):
    pick = random.Random(1)
    for _ in range(150):
        text = bytes(pick.choice(b"theanding ") for _ in range(pick.randrange(1, 150)))
        table = vocabulary.last_tokens(text)
        assert vocabulary.walk(table) == vocabulary.merge(text)
        assert vocabulary.last_tokens(text + b"ing", table) == vocabulary.last_tokens(text + b"ing")
        start = pick.randrange(len(text))
        end, new = pick.randrange(start, len(text) + 1), b"thea"[:pick.randrange(5)]
        edited, table = vocabulary.edited(text, table, start, end, new)
        assert table == vocabulary.last_tokens(edited)
