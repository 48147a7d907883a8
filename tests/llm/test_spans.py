"""Credentials and personal data. All values are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import time
import zlib
from urllib.parse import quote

from leadlake.llm import personal, queries, secrets

KEY = "AKIA" + "EXAMPLE0" * 2


def plain(text, rules):
    """Leftmost matches of the patterns as given, without any short cut."""
    return [(kind, *m.span()) for kind, pattern, check in rules for m in re.finditer(pattern, text) if check(m)]


SECRET_RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]


def digits(text):
    return "".join(c for c in text if c in "0123456789")


PERSONAL_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and personal.luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15)]


def test_plain_finds_match_the_patterns():
    pick = random.Random(4)
    parts = ["token", "API_KEY", "passwd", '"', "'", " ", ":", "=", "abc12345", "zz", KEY, "AKIA", "0af" * 11, "é", "\n", "secret_token = ",
             "a.b@c.d", "@", "x@y", "1.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "411111111111111-1", "+1 (555) 010-9999", "+", "12", "-", "(7)"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 12)))
        assert list(secrets.scan(text)) == plain(text, SECRET_RULES), text
        assert list(personal.strict(text)) == plain(text, PERSONAL_RULES), text


def test_secrets_in_encoded_layers():
    inner = "password = hunter2hunter2"
    layers = [quote(inner, safe=""), quote(quote(inner, safe=""), safe=""), "".join(f"\\u{ord(c):04x}" for c in inner),
              base64.b64encode(inner.encode()).decode(), base64.b64encode(gzip.compress(inner.encode())).decode(),
              base64.b64encode(base64.b64encode(inner.encode())).decode()]
    for layer in layers:
        text = f"see é {layer} end"
        (kind, start, end, encoded), = secrets.find(text)
        assert (kind, encoded) == ("assign", True) and text[start:end].rstrip("=") in layer and end - start > len(layer) // 2
    apart = "x%41\u00a0" * 50 + quote(inner, safe="")
    assert [apart[start:] for _, start, _, _ in secrets.find(apart)] == [quote(inner, safe="")]
    assert secrets.find("100%41%zz \\u12 " + "abcdefghijklmnopqrstuvwxyz" * 9) == []


def test_escaped_secrets_with_plain_spaces():
    for secret in (r'password\u0022: \u0022hunter2hunter2', "password%3D hunter2hunter2", "password %253D hunter2hunter2", r"token\x3d  hunter2hunter2"):
        text = f"é%C3%A9 {secret} %41\nend"
        assert [(kind, text[a:b], encoded) for kind, a, b, encoded in secrets.find(text)] == [("assign", secret, True)]


def test_repeated_encoded_secrets_are_all_found():
    for inner in ("password = hunter2hunter2", "password = hunter2hunter2xx"):
        for layer in (quote(inner, safe=""), base64.b64encode(inner.encode()).decode(), base64.b64encode(gzip.compress(inner.encode())).decode()):
            for between in ("\n", " and "):
                text = between.join([layer] * 3)
                assert [text[a:b] for _, a, b, _ in secrets.find(text)] == [layer] * 3


def test_secrets_in_wrapped_base64():
    secret = "password = hunter2hunter2"
    for before in range(30, 60):
        inner = f"{'.' * before}\n{secret}\n\u00a0\u200d{'-' * 90}\ntoken: abcdefgh12\n".encode()
        for lead in ("", "see\n", "/usr/share/some/folder\n"):
            text = lead + base64.encodebytes(inner).decode() + "Regards"
            spans = [text[a:b] for _, a, b, _ in secrets.find(text)]
            assert len(spans) == 2 and len(spans[0].replace("\n", "")) >= len(secret) * 4 // 3
    noise = random.Random(5).randbytes(300).hex(" ")
    packed = base64.encodebytes(gzip.compress(f"{noise} {secret}".encode())).decode()
    for lead in ("", "/usr/share/some/folders\n"):
        text = f"{lead}{packed}end"
        (_, start, end, _), = secrets.find(text)
        assert start == len(lead) and end >= len(lead + packed) - 1


def test_compressed_values_are_scanned_to_their_end(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "REPEATED", 100)
    noise = random.Random(6)
    for size in (960, 990, 1010, 5000):
        inner = "".join(noise.choice("klmnop \n") for _ in range(size)) + " password = hunter2hunter2 end"
        for pack in (gzip.compress, bz2.compress, lzma.compress, zlib.compress):
            text = f"see {base64.b64encode(pack(inner.encode())).decode()} end"
            assert [kind for kind, *_ in secrets.find(text)] == ["assign"]


def test_long_texts_take_time_in_proportion():
    noise = random.Random(7)

    def seconds(work, text):
        start = time.process_time()
        work(text)
        return time.process_time() - start

    wrapped = base64.encodebytes(noise.randbytes(1 << 20)).decode()
    cookies = "\n".join(base64.b64encode(zlib.compress(noise.randbytes(40))).decode() for _ in range(3000))
    escapes = "%" + "25" * 20_000
    listed = "".join(f"a{i}@example.com 10.0.0.{i % 256} 5550{i:06d} " for i in range(3000))
    for work, text in ((secrets.find, wrapped), (secrets.find, cookies), (secrets.find, escapes), (personal.candidates, listed)):
        assert seconds(work, text * 4) < 10 * seconds(work, text) + 0.5


def test_candidates_never_meet_plain_finds():
    pick = random.Random(8)
    parts = ["a.b@c.de", " ", "(at)", "x [at] y.org", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", "12345678", "-", "/", "55"]
    for _ in range(2000):
        found = personal.candidates("".join(pick.choice(parts) for _ in range(pick.randrange(1, 14))))
        plain = [(f["start"], f["end"]) for f in found if not f["extra"]]
        assert not any(a < f["end"] and f["start"] < b for f in found if f["extra"] for a, b in plain)


def test_addresses_with_very_many_zeros():
    zeros = "0" * 5000
    assert list(personal.strict(f"{zeros}1.2.3.{zeros}")) == [("ip", 0, 10006)]
    assert not [f for f in personal.strict(f"{zeros}256.2.3.4") if f[0] == "ip"]


def test_votes_accept_agreeing_candidates_only():
    patterns = [("phone", "11111", 400), ("phone", "1111-", 500), ("phone", "01111", 60), ("phone", "000--", 900), ("phone", "0000-", 900)]
    found = personal.learn(patterns)
    assert found["phone", "11111"] > 0.95 > 0.5 > found["phone", "0000-"]


def test_reports_of_odd_tables(documents, monkeypatch):
    texts = [None, "", f"x {KEY} me@example.com", "x" * 200_000, "9" * 50_000, "a." * 50_000 + "@", f"x {KEY} me@example.com"]
    docs = documents(texts)
    monkeypatch.setattr(queries, "read_table", lambda *_: docs)
    for report, kind in ((queries.secret_spans, "access"), (queries.personal_spans, "email")):
        rows = {r.doc_id: r for r in report(None, "").collect()}
        assert len(rows) == len(texts) and [i for i, r in rows.items() if r[f"n_{kind}"]] in ([2, 6], [6, 2])
        assert rows[2].base_sha256 == hashlib.sha256(rows[2].spans.encode()).hexdigest() and not rows[0].spans
    monkeypatch.setattr(queries, "read_table", lambda *_: docs.limit(0))
    assert queries.personal_spans(None, "").count() == queries.secret_spans(None, "").count() == 0
