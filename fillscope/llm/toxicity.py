"""Toxicity of documents whose toxic words may be disguised.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``looooser``. A noisy-channel
decoder restores them: every disguised token becomes a lattice of letters it may
stand for (look-alike characters, separators that may be dropped or end a word, runs
that may collapse), and a Viterbi search picks the likeliest path under a character
trigram model of the whole corpus. Words and word beginnings of the restored text are
then looked up in a lexicon learned from labelled documents; a document is as toxic as
its worst word.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import fold, labelled_sample, map_rows, read

# Characters that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
    "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
    "€": "e", "£": "l", "¡": "i",
}
SEPARATORS = " .-_*~'/\\,"
SYMBOLS = 64
# Letters that each differ from the next can only stand for themselves, and what surrounds
# them is dropped unless it may be a letter.
AROUND = rf"(?:[^\w{re.escape(''.join(LOOKALIKES))}]|_)*+"
PLAIN = re.compile(rf"{AROUND}(?:([^\W\d_])(?!\1))*{AROUND}")
SPACED = re.compile(r"(?<![^\W_])(?:\S\s+){3,}\S(?![^\W_])")
LETTERS = re.compile(r"[^\W\d_]+")
RUN = re.compile(r"(.)\1*", re.S)
PREFIXES = (4, 5, 6)


def symbol_classes() -> np.ndarray:
    """Class of each code point below 0x3000: 0 no letter, a to z 1 to 26, others hashed."""
    table = np.zeros(0x3000, np.int64)
    for code in range(0x3000):
        char = chr(code)
        if "a" <= char <= "z":
            table[code] = code - 96
        elif char.isalpha():
            table[code] = 27 + code % (SYMBOLS - 27)
    return table


CLASSES = symbol_classes()
CLASS_LIST, LAST_CLASS = CLASSES.tolist(), len(CLASSES) - 1


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASSES[np.minimum(codes, len(CLASSES) - 1)]


def count_trigrams(texts: list[str | None]) -> np.ndarray:
    """Counts of letter-class trigrams; words are bounded by class 0."""
    total = np.zeros(SYMBOLS**3, np.int64)
    for text in texts:
        for start in range(0, len(text or ""), 1 << 20):
            c = classes_of(f"  {text[start : start + (1 << 20) + 2].lower()} ")
            code = (c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:]
            total += np.bincount(code, minlength=SYMBOLS**3)
    return total


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities ``[before, last, next]`` from the texts of all documents.

    Each task sends one count per trigram it saw; the table has a fixed size.
    """

    def count(rows: dict) -> dict:
        text = "\n".join(t for t in rows["text"] if t)
        counts = count_trigrams([text])
        seen = np.flatnonzero(counts)
        return {"gram": seen, "n": counts[seen]}

    grams = map_rows(docs.select("text"), count, "gram int, n long")
    table = np.full(SYMBOLS**3, 0.02)
    for row in grams.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        table[row.gram] += row.n
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = table.sum(axis=0, keepdims=True)
    pairs = pairs / pairs.sum(axis=2, keepdims=True)
    smooth = table + 5 * pairs
    return np.log(smooth / smooth.sum(axis=2, keepdims=True)).astype(np.float32)


@lru_cache(maxsize=100_000)
def readings(char: str, n: int, edge: bool) -> list[tuple[str, float]]:
    """What a run of ``n`` equal characters (3 for more) may stand for and at what cost.

    ``#`` ends a word, the empty string drops the run.
    """
    if char in SEPARATORS:
        return [("", 0.5), ("#", 2.0)] if n == 1 else [("#", 0.0)]
    if char.isalpha():
        once, twice = (char, 0.0 if n == 1 else 1.0), (char * 2, 0.0 if n == 2 else 2.0)
        return [once] if n == 1 else [once, twice]
    away = 4.0 if edge and not char.isdigit() else 12.0
    return [*((letter, 1.0) for letter in LOOKALIKES.get(char, "")), ("#", away), ("", away + 1)]


def lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """The readings of each run of equal characters."""
    for run in RUN.finditer(token):
        start, end = run.span()
        yield readings(run[1], min(end - start, 3), start == 0 or end == len(token))


def restore(token: str, model: list[float]) -> str:
    """The likeliest words behind a disguised lower-case token, joined by blanks.

    ``model`` is the character model as a flat list. What all paths share is put aside
    from time to time, so that the work grows only with the token's length.
    """
    done: list[str] = []
    best: dict[int, tuple[float, str]] = {0: (0.0, "")}  # last two letter classes -> cheapest path
    for step, options in enumerate(chain(lattice(token), [[("#", 0.0)]]), 1):
        after: dict[int, tuple[float, str]] = {}
        for letters, (cost, out) in best.items():
            for emitted, price in options:
                state, total = letters, cost + price
                for char in emitted:
                    c = 0 if char == "#" else CLASS_LIST[min(ord(char), LAST_CLASS)]
                    if c or state % SYMBOLS:
                        total -= model[state * SYMBOLS + c]
                    state = state % SYMBOLS * SYMBOLS + c
                if state not in after or total < after[state][0]:
                    after[state] = (total, out + emitted)
        best = after
        if step % 64 == 0:
            shared = commonprefix([out for _, out in best.values()])
            done.append(shared)
            best = {state: (cost, out[len(shared) :]) for state, (cost, out) in best.items()}
    return "".join([*done, min(best.values())[1]]).replace("#", " ").strip()


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by ``*``."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)] if len(word) > 2 else []


class Restorer(dict):
    """Token -> its words after restoring, remembered up to a bound."""

    def __init__(self, model: np.ndarray, most: int = 300_000):
        super().__init__()
        self.model, self.most = model.ravel().tolist(), most

    def __missing__(self, token: str) -> tuple[str, ...]:
        words = LETTERS.findall(token)
        if not PLAIN.fullmatch(token):
            words += restore(token, self.model).split()
        if len(self) >= self.most:
            self.clear()
        self[token] = found = tuple(words)
        return found

    def spans(self, text: str) -> Iterator[str]:
        """Stretches behind runs of single characters. Where a spaced-out word begins
        and ends is uncertain next to ordinary one-letter words, so all are tried."""
        for found in SPACED.findall(text):
            span = " ".join(found.split())
            for start in range(0, len(span), 80):
                joined = restore(span[start : start + 110], self.model).replace(" ", "")
                for size in range(4, 13):
                    yield from (joined[i : i + size] for i in range(len(joined) - size + 1))


class Scorer(dict):
    """Token -> toxicity of its worst word."""

    def __init__(self, model: np.ndarray, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon, self.restorer = lexicon, Restorer(model, 1)

    def word(self, word: str) -> float:
        return max((self.lexicon.get(f, 0.0) for f in features(word)), default=0.0)

    def __missing__(self, token: str) -> float:
        if len(self) >= 1_000_000:
            self.clear()
        self[token] = worst = max(map(self.word, self.restorer[token]), default=0.0)
        return worst

    def text(self, text: str | None) -> float:
        text = (text or "").lower()
        worst = max(map(self.__getitem__, set(text.split())), default=0.0)
        return max(worst, max(map(self.word, self.restorer.spans(text)), default=0.0))


def document_features(text: str | None, restorer: Restorer) -> set[str]:
    words = {w for token in set((text or "").lower().split()) for w in restorer[token]}
    return {f for word in words for f in features(word)}


def mark(text: str | None) -> int:
    """Smallest hash of the longer words; copies of a text nearly always share it."""
    words = {w for w in (text or "").lower().split() if len(w) > 4}
    return min((zlib.crc32(w.encode("utf-8", "replace")) for w in words), default=0)


def telling_features(
    held: list[np.ndarray], weight: np.ndarray, clean: np.ndarray, base: float, depth: int = 4
) -> dict[int, float]:
    """Explain the toxic documents by few features; return the evidence for each.

    ``held`` has each toxic document's feature numbers, ``weight`` what the document
    counts (copies share one vote), ``clean`` how many clean documents hold each
    feature. Takes the feature with the largest log likelihood gain over the base rate,
    again and again; a document that holds ``depth`` features taken no longer counts.
    Words that merely stand beside the toxic ones are left over.
    """
    size, taken = len(clean), {}
    features = np.concatenate([*held, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    covers = np.zeros(len(held), np.int64)
    while len(features):
        left = np.bincount(features, weight[owner], size)
        n = np.maximum(left + clean, 1e-9)
        share = np.clip(left / n, 1e-9, 1 - 1e-9)
        gain = left * np.log(share / base) + clean * np.log((1 - share) / (1 - base))
        gain[share <= base] = 0
        best = int(gain.argmax())
        if gain[best] <= np.log(1 / base):
            break
        taken[best] = float(gain[best])
        covers[owner[features == best]] += 1
        keep = (covers[owner] < depth) & (features != best)
        features, owner = features[keep], owner[keep]
    return taken


def learn_lexicon(docs: DataFrame, sample: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Toxicity of words and word beginnings, from labelled documents.

    Counts how many toxic and clean documents hold each feature, keeps all that mark toxic
    ones, and takes those that tell the toxic documents apart.
    A feature's value is the toxic share of the documents that hold it, discounted by
    how many features would have as much evidence by chance.
    """
    totals = sample.agg(F.sum("label").alias("t"), F.count("label").alias("n")).first()
    if not totals.t or totals.t == totals.n:
        return {}
    base = totals.t / totals.n

    def count(rows: dict) -> dict:
        restorer, toxic, clean = Restorer(model), Counter(), Counter()
        for text, label in zip(rows["text"], rows["label"], strict=True):
            (toxic if label else clean).update(document_features(text, restorer))
        names = list(toxic.keys() | clean.keys())
        return {
            "feature": names,
            "toxic": [toxic[f] for f in names],
            "clean": [clean[f] for f in names],
        }

    # The labelled sample has a fixed largest size, so it may be broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    found = (
        map_rows(labelled.select("text", "label"), count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 2) & (share >= 0.8))
        .select("*", gain.alias("gain"))
        .collect()
    )
    rows = sorted(found, key=lambda row: (-row.gain, len(row.feature), row.feature))
    number = {row.feature: i for i, row in enumerate(rows)}

    def held(rows: dict) -> dict:
        restorer = Restorer(model)
        found = (document_features(text, restorer) for text in rows["text"])
        return {
            "held": [sorted(number[f] for f in fs if f in number) for fs in found],
            "mark": [mark(text) for text in rows["text"]],
        }

    toxic = map_rows(
        labelled.where("label = 1").select("text"), held, "held array<int>, mark long"
    ).collect()
    copies = Counter(row.mark for row in toxic)
    evidence = telling_features(
        [np.array(row.held, np.int64) for row in toxic],
        np.array([1 / copies[row.mark] for row in toxic]),
        np.array([row.clean for row in rows]),
        base,
    )
    return {
        rows[i].feature: (rows[i].toxic + base)
        / (rows[i].toxic + rows[i].clean + 1)
        / (1 + len(rows) * float(np.exp(-gain)))
        for i, gain in evidence.items()
    }


def toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000):
    """Learn from ``labels (doc_id, toxic)`` and return a function: text column -> score.

    ``max_labelled`` bounds the labelled documents the lexicon is learned from;
    the character model covers every document. Null and empty texts score 0, as does
    everything when the labels hold a single class.
    """
    model = character_model(docs)
    sample = labelled_sample(labels, "toxic", max_labelled)
    lexicon = learn_lexicon(docs, sample, model)
    name = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _SCORERS.get(name)
        if scorer is None:
            _SCORERS.clear()
            scorer = _SCORERS[name] = Scorer(model, lexicon)
        for texts in batches:
            yield pd.Series([scorer.text(text) for text in texts], dtype="float64")

    return score


# The scorer of the latest model, kept between the tasks of one Python worker.
_SCORERS: dict[str, Scorer] = {}


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fold."""
    return labels.where(fold("doc_id", 5) != 0)


def with_toxicity(docs: DataFrame, score: Column) -> DataFrame:
    return docs.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score")
    ).select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fold."""
    docs = read(spark, folder, "documents")
    score = toxicity_model(docs, training_labels(read(spark, folder, "labels")))
    return with_toxicity(docs, score(F.col("text")))
