import hashlib
import re

from leadlake.llm import infill


def brute(doc_id, text):
    """What the rearranged text must be, one token at a time."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_brute_force_and_restores(documents, spark):
    odd = ["", None, "a", " ", "é", "漢字 and 🎉🎉 x", "a <P> b", "<S", "P><", "<<P", "M>", "Ünïcode\n\twords", "x" * 50,
           "one two, three!", "\x00\x01", "ab" * 40_000 + " é" * 40_000]
    texts = odd * 9
    made = infill.fill_in_middle(documents(texts, form=["f"] * len(texts)))
    rows = infill.restore(made).collect()
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows] == [brute(r.doc_id, texts[r.doc_id]) for r in rows]
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    lone = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in infill.fill_in_middle(lone).collect()] == [brute(None, "a b c")] * 2
    assert infill.restore(infill.fill_in_middle(documents(["x"]).limit(0))).count() == 0


def test_moves_texts_in_pieces(monkeypatch, documents):
    monkeypatch.setattr(infill, "AT_ONCE", 10)
    texts = ["one two", None, "three four five six", "é", ""] * 4
    rows = infill.restore(infill.fill_in_middle(documents(texts))).collect()
    assert [r.restored for r in rows] == [t or "" for t in texts]
