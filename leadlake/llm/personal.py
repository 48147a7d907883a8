"""Find personal data: patterns, word lists and context vote, and a model learns whom to trust.

Besides what strict patterns match, looser candidates are gathered. Several labelers vote on each:
for, against or not at all. Over all documents, the votes are counted by pattern of votes;
expectation-maximisation on these counts estimates how reliable each labeler is, and a
logistic model trained on the resulting probabilities decides which patterns of votes are accepted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.session import work_root

KINDS = ("email", "ip", "card", "phone")
#: Probability from which a candidate is accepted.
ACCEPTED = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+", re.I)
_NUMBER = re.compile(r"(?<![0-9.+])[0-9(](?:[\x20()./-]{0,2}[0-9])+")
_DIGITS = re.compile("[^0-9]+")

#: Endings of common domains, and words that stand before a kind of personal data.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "uk", "ch", "at", "in", "us"}
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others as in card numbers."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def strict(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the spans that strict patterns match, by kind and start."""
    done, at = 0, text.find("@")
    while at >= 0:
        before, domain = text[done:at], _DOMAIN.match(text, at + 1)
        start = at - len(before) + len(before.rstrip(_LOCAL))
        if domain and start < at:
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.sub("", m[0])) <= 15:
            yield "phone", *m.span()


def _loose(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates beyond the strict patterns: spelt-out addresses and plain numbers of a fitting length."""
    for m in _SPELT.finditer(text):
        yield "email", *m.span()
    for m in _NUMBER.finditer(text):
        size = len(_DIGITS.sub("", m[0]))
        if 8 <= size <= 19:
            yield ("card" if size > 12 else "phone"), *m.span()


def _votes(text: str, kind: str, start: int, end: int, matched: bool) -> str:
    """One vote of each labeler: 1 for, 0 against, - none."""
    value = text[start:end]
    digits = _DIGITS.sub("", value)
    before = CONTEXT[kind].search(text, max(0, start - 30), start)
    ending = re.split(r"[^A-Za-z]+", value)[-1].lower()
    listed = {"email": ending in DOMAINS, "card": digits[:1] in tuple("3456"), "phone": value[0] in "+("}.get(kind)
    valid = {"email": True, "card": bool(digits) and luhn(digits), "phone": 9 <= len(digits) <= 13}.get(kind)
    varied = len(set(digits)) > 3 if kind in ("card", "phone") else None
    return "".join("-" if v is None else str(int(v)) for v in (matched, listed, valid, varied, True if before else None))


def candidates(text: str) -> list[dict]:
    """All spans to decide on, strict ones first, each by kind and start."""
    found = [(*f, False) for f in strict(text)]
    taken = sorted((a, b) for _, a, b, _ in found)
    reach = list(accumulate((b for _, b in taken), max))  # where the spans so far end at the latest
    for kind, a, b in _loose(text):
        before = bisect_left(taken, (b,))  # spans that start before this one ends
        if not before or reach[before - 1] <= a:
            found.append((kind, a, b, True))
    return [{"kind": k, "start": a, "end": b, "extra": x, "votes": _votes(text, k, a, b, not x)} for k, a, b, x in found]


def learn(patterns: list[tuple[str, str, int]], rounds: int = 50) -> dict[tuple[str, str], float]:
    """How likely each pattern of votes (kind, votes, count) marks personal data."""
    out: dict[tuple[str, str], float] = {}
    for kind in {k for k, _, _ in patterns}:
        own = [(v, n) for k, v, n in patterns if k == kind]
        weight = np.array([n for _, n in own], float)
        votes = np.array([[{"1": 1, "0": -1, "-": 0}[c] for c in v] for v, _ in own])
        true = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
        for _ in range(rounds):  # reliabilities from probabilities, then probabilities from reliabilities
            share = (weight @ true + 1) / (weight.sum() + 2)
            hit, miss = ((weight * p) @ (votes == 1) + 1 for p in (true, 1 - true))
            quiet, deny = ((weight * p) @ (votes == -1) + 1 for p in (true, 1 - true))
            right = np.clip(hit / (hit + quiet), 0.5, 0.999)  # says yes to personal data
            wrong = np.clip(miss / (miss + deny), 0.001, 0.5)  # says yes to other things
            odds = np.log(share / (1 - share)) + (votes == 1) @ np.log(right / wrong) + (votes == -1) @ np.log((1 - right) / (1 - wrong))
            true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        features = np.column_stack((votes == 1, votes == -1, np.ones(len(own)))).astype(float)
        model, pull = np.zeros(features.shape[1]), weight / weight.sum()
        for _ in range(2000):
            guess = 1 / (1 + np.exp(-np.clip(features @ model, -30, 30)))
            model -= 2.0 * (features.T @ (pull * (guess - true)) + 1e-4 * model)
        for (v, _), p in zip(own, 1 / (1 + np.exp(-np.clip(features @ model, -30, 30)))):
            out[kind, v] = float(p)
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document's whole text, as doc_id and ``spans``.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``extra``, which is false for
    what strict patterns match and true for what the model adds. Strict spans come first, each
    part by kind and start. NULL and empty texts have none. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    folder = work_root(spark, "personal")
    schema = "spans array<struct<kind: string, start: long, end: long, extra: boolean, votes: string>>"
    map_texts(docs, schema, lambda: lambda texts: [[candidates(t) for t in texts]]).write.parquet(folder)
    found = spark.read.parquet(folder)
    counts = found.select(F.inline("spans")).groupBy("kind", "votes").count()
    sure = [f"{kind}{votes}" for (kind, votes), p in learn([tuple(r) for r in counts.collect()]).items() if p >= ACCEPTED]
    accepted = F.array(*map(F.lit, sure)) if sure else F.array().cast("array<string>")
    kept = F.filter("spans", lambda s: ~s["extra"] | F.array_contains(accepted, F.concat(s["kind"], s["votes"])))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["extra"].alias("extra"))).alias("spans"))
