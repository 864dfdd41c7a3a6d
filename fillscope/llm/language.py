"""Language of a text by its words, and by their character n-grams where they are unknown.

Every known word votes with its log frequency in each language. An unknown word falls
back to its 5-grams, then 4-grams and so on, until some are known. The votes of all words of the text
decide.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import fold, map_rows, read, staged



def characters(kinds: str) -> str:
    """All characters whose Unicode category begins with one of ``kinds``, as ranges for a pattern."""
    found = "".join("x" if category(chr(code))[0] in kinds else " " for code in range(0x33480))
    return "".join(f"{chr(run.start())}-{chr(run.end() - 1)}" for run in re.finditer("x+", found))


# Vowel signs and accents are marks (M) that continue a word.
LETTER = re.compile(f"[{characters('L')}]")
WORDS = re.compile(f"[{characters('L')}][{characters('LM')}]*")
ORDERS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of the bounded word, marked by their length."""
    bounded = f"<{word}>" if n > 1 else word
    return [f"{n}{bounded[i : i + n]}" for i in range(len(bounded) - n + 1)]


def sampled(docs: DataFrame, sizes: dict[str, int], max_per_language: int) -> DataFrame:
    """About ``max_per_language`` documents of each language, chosen by id hash.

    ``sizes`` has how many documents each language has.
    """
    shares = [F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_per_language / n))]
    share = F.create_map(*shares) if shares else F.create_map().cast("map<string,double>")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return docs.where(draw < share[F.col("lang")]).select("lang", "text")


class Votes(dict):
    """Token -> row of the table of votes, made on first use and forgotten beyond a bound."""

    def __init__(self, features: list[str], votes: np.ndarray, most: int = 500_000):
        super().__init__()
        self.known = dict(zip(features, votes, strict=True))
        self.table = np.zeros((most, votes.shape[1] + 1), np.float32)

    def word(self, word: str) -> np.ndarray | float:
        if (found := self.known.get(word)) is not None:
            return found
        for n in ORDERS:
            if found := [self.known[g] for g in grams(word, n) if g in self.known]:
                return np.mean(found, axis=0)
        return 0.0

    def __missing__(self, token: str) -> int:
        row = self[token] = len(self)
        words = WORDS.findall(token)
        self.table[row, :-1] = sum(map(self.word, words))
        self.table[row, -1] = len(words)
        return row

    def of(self, text: str) -> np.ndarray:
        """Votes for each language, and the number of words that voted."""
        total = np.zeros(self.table.shape[1])
        tokens = text.lower().split()
        for start in range(0, len(tokens), 100_000):
            part = tokens[start : start + 100_000]
            if len(self) + len(part) > len(self.table):
                self.clear()
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0)
        return total


def language_model(docs: DataFrame, max_per_language: int = 4_000, least_seen: int = 3):
    """Learn from ``docs (doc_id, text, lang)``; return a function: text -> (lang, score).

    ``max_per_language`` bounds the documents learned from. Words and n-grams seen fewer than
    ``least_seen`` times in them are left out. Rows without text or language teach
    nothing. A text without letters, a null text, or any text when nothing was learned
    is ``und`` with score 0. The score is the language's posterior probability under
    the mean vote of the words, sharpened with the root of their number.
    """

    def count(rows: dict) -> dict:
        counts: Counter = Counter()
        for lang in set(rows["lang"]):
            texts = (t.lower() for t, own in zip(rows["text"], rows["lang"], strict=True) if own == lang)
            words = Counter(w for t in texts for w in WORDS.findall(t))
            for word, n in words.items():
                counts[lang, word] += n
                for order in ORDERS:
                    for gram in grams(word, order):
                        counts[lang, gram] += n
        keys = list(counts)
        return {
            "lang": [k[0] for k in keys], "feature": [k[1] for k in keys], "n": list(counts.values())
        }

    taught = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = dict(sorted(map(tuple, taught.groupBy("lang").count().collect())))
    languages = list(sizes)
    found = map_rows(sampled(taught, sizes, max_per_language), count, "lang string, feature string, n long")
    in_each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
    # N-grams begin with their length, words with a letter; each order is a model of its own.
    counted = staged(
        found.groupBy("feature").agg(F.sum("n").alias("total"), F.array(F.lit(0), *in_each).alias("n")),
        "language",
    )
    is_gram = F.col("feature").rlike("^[0-9]")
    features, votes = [], [np.zeros((0, len(languages)), np.float32)]
    for kind in (~is_gram, is_gram):
        rows = counted.where(kind & (F.col("total") >= least_seen)).select("feature", "n").toArrow()
        names = rows["feature"].to_pylist()
        n = rows["n"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)[:, 1:] if names else votes[0]
        orders = np.array([name[0] if name[0].isdigit() else "" for name in names])
        shares = np.zeros(n.shape, np.float32)
        for order in set(orders.tolist()):
            own = orders == order
            shares[own] = np.log((n[own] + 0.1) / (n[own].sum(axis=0) + 1))
        features += names
        votes.append(shares)
    votes = np.concatenate(votes)
    name = uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = _VOTES.get(name)
        if table is None:
            _VOTES.clear()
            table = _VOTES[name] = Votes(features, votes)
        for texts in batches:
            yield pd.DataFrame([decide(text, table, languages) for text in texts], columns=["lang", "score"])

    return predict


# The votes under the latest model, kept between the tasks of one Python worker.
_VOTES: dict[str, Votes] = {}


def decide(text: str | None, votes: Votes, languages: list[str]) -> tuple[str, float]:
    if not languages or not text or not LETTER.search(text):
        return UNDETERMINED, 0.0
    *total, words = votes.of(text)
    total = np.array(total)
    chance = np.exp((total - total.max()) / np.sqrt(words))
    best = int(total.argmax())
    return languages[best], float(chance[best] / chance.sum())


def training_documents(docs: DataFrame) -> DataFrame:
    """Documents outside the held-out fold."""
    return docs.where(fold("doc_id", 4) != 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = read(spark, folder, "documents")
    predict: Column = language_model(training_documents(docs))(F.col("text"))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), predict.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
