"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.llm.sampling import bounded_each

#: Labelled documents that the model learns from, and different words that it keeps, for each language.
DOCUMENTS, WORDS = 5_000, 60_000
#: Longest character n-gram, with marks at both ends of a word.
LONGEST = 5
#: Unseen words that a task remembers the scores of; this only saves time.
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words, and of n-grams for words that it has not seen, in each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """``counts`` has language, word and how often the word occurs in it."""
        self.languages = sorted({language for language, _, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        words: dict[str, np.ndarray] = {}
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
        none = np.zeros(len(column))
        for language, word, n in counts:
            at = column[language]
            words.setdefault(word, none.copy())[at] += n
            for gram, times in Counter(self._grams(f"<{word}>")).items():
                grams[len(gram)].setdefault(gram, none.copy())[at] += n * times
        self.words = self._logs(words)
        self.grams = {gram: logs for found in grams for gram, logs in self._logs(found).items()}

    @staticmethod
    def _grams(word: str) -> list[str]:
        return [word[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(word) - n + 1)]

    @staticmethod
    def _logs(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        if not counts:
            return {}
        table = np.array(list(counts.values())) + 0.5
        return dict(zip(counts, np.log(table / table.sum(axis=0)).astype(np.float32)))

    def unseen(self, word: str) -> np.ndarray:
        """Score of a word by the longest known n-gram at each point, read from left to right."""
        word, at, score = f"<{word}>", 0, np.zeros(len(self.languages), np.float32)
        while at < len(word):
            for n in range(LONGEST, 0, -1):
                if (logs := self.grams.get(word[at:at + n])) is not None:
                    score += logs
                    break
            at += n
        return score


class _Scores(dict):
    """Row of each word in a table of scores, filled as words turn up."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((REMEMBERED, len(model.languages)), np.float32)
        super().__init__()

    def __missing__(self, word: str) -> int:
        logs = self.model.words.get(word)
        row = self[word] = len(self)
        self.table[row] = self.model.unseen(word) if logs is None else logs
        return row


def train(docs: DataFrame) -> LanguageModel:
    """Learn from documents with text and lang: the most frequent words of a bounded sample of each language."""
    known = bounded_each(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), DOCUMENTS, "lang")
    counts = (known.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
              .groupBy("lang", "word").count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = counts.withColumn("place", place).where(F.col("place") <= WORDS).drop("place").orderBy(F.desc("count"), "lang", "word")
    return LanguageModel([tuple(r) for r in counts.collect()])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every document's whole text, as doc_id, ``lang_pred``, ``score``.

    ``score`` is the share of that language among all, from 0 to 1. Texts that are NULL or have no
    letter, and all texts if the model knows no language, give ``und`` and 0. Repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        rows = _Scores(known)

        def one(text: str) -> tuple[str, float]:
            if not known.languages or not any(map(str.isalpha, text)):
                return "und", 0.0
            words = _WORD.findall(text.lower())
            total = np.zeros(len(known.languages))
            for i in range(0, len(words), 50_000):
                if len(rows) > REMEMBERED - 50_000:
                    rows.clear()
                part = words[i:i + 50_000]
                total += rows.table[np.fromiter(map(rows.__getitem__, part), np.int64, len(part))].sum(axis=0)
            share = np.exp(total - total.max())
            return known.languages[int(total.argmax())], float(1 / share.sum())

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, "lang_pred string, score double", start)
