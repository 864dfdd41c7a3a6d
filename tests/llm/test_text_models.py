"""Toxicity, language and quality models: what they learn, and odd texts.

Insults, their disguises and all labels are made up for these tests."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillscope.llm import language, quality_classifier, toxicity


def scores(docs, score):
    return {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text")).alias("s")).collect()}


@pytest.fixture(scope="module")
def labelled(spark, docs_of, prose):
    rows, labels = [], []
    for i in range(200):
        insult = ("zorgwit", "plumkof")[i % 2] if i % 4 < 2 else ""
        rows.append((i, f"{prose(30, i)} {insult} {prose(30, i + 1000)}", "en", "a"))
        labels.append((i, int(bool(insult)), i % 2))
    tests = ["z0rgw1t", "zoooorgwit", "z.o.r.g.w.i.t", "z o r g w i t", "plumk0f!!", "PLUMKOF,"]
    tests += ["z  o\tr \n g\u00a0w  i  t", "zzoorrggwwiitt", "20r9w17", "zorgwi7", "z,o,r,g,w,i,t", "z o r g w i t.", "(p l u m k o f)", "x1_" * 30 + "--z0rgw1t"]
    rows += [(1000 + i, f"{prose(20, i)} {t} {prose(20, i + 5)}", "en", "a") for i, t in enumerate(tests)]
    rows += [(2000, None, None, None), (2001, "", "en", "a"), (2002, prose(60_000, 3), "en", "a")]
    return docs_of(rows), spark.createDataFrame(labels, "doc_id long, toxic int, quality int"), len(tests)


def test_disguised_words_are_found_and_clean_texts_left_alone(labelled):
    docs, labels, tests = labelled
    found = scores(docs, toxicity.toxicity_model(docs, labels))
    assert all((found[i] >= 0.5) == (i % 4 < 2) for i in range(200))
    assert all(found[1000 + i] >= 0.5 for i in range(tests)), found
    assert found[2000] == found[2001] == 0 and found[2002] < 0.5


def test_without_labels_nothing_is_toxic(labelled):
    docs, labels, _ = labelled
    few = docs.where("doc_id < 5 OR doc_id = 2000")
    assert set(scores(few, toxicity.toxicity_model(few, labels.limit(0))).values()) == {0.0}
    assert scores(docs.limit(0), toxicity.toxicity_model(docs.limit(0), labels)) == {}


def test_language_of_held_out_texts(spark, docs_of, prose):
    known = docs_of([(i, prose(80, i, lang), lang, "a") for i in range(60) for lang in ("en", "de")])
    texts = [prose(40, 900, "en"), prose(40, 901, "de"), None, "", "12 34 !!", prose(50_000, 902, "de"), "the"]
    asked = docs_of([(i, t, None, None) for i, t in enumerate(texts)])
    predict = language.language_model(known)
    rows = asked.select("doc_id", predict("text").alias("p")).collect()
    found = {r.doc_id: r.p.lang for r in rows}
    assert found == {0: "en", 1: "de", 2: "und", 3: "und", 4: "und", 5: "de", 6: "en"}
    assert all(0 <= r.p.score <= 1 for r in rows)
    nothing = language.language_model(known.limit(0))
    assert {r.p.lang for r in asked.select(nothing("text").alias("p")).collect()} == {"und"}


def test_restored_words_are_the_cheapest_path():
    """Every path through the lattice of short disguised words is tried."""
    texts = ["idiot stupid ladies list total solid", "it is a list of lost idols", "sit still"]
    counts = toxicity.count_trigrams(texts).reshape([toxicity.SYMBOLS] * 3) + 0.02
    model = np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)

    def cost(path):
        total, letters = sum(price for _, price in path), [0, 0]
        for char in "".join(letter for letter, _ in path):
            c = 0 if char == "#" else int(toxicity.CLASSES[min(ord(char), toxicity.LAST_CLASS)])
            if c or letters[-1]:
                total -= float(model[letters[-2], letters[-1], c])
            letters.append(c)
        return total

    for token in ["1d10t", "i.d.i.o.t", "5tup1d", "ll1st", "s-t-1", "!!", "1", "a..b", "500"]:
        costs = {}
        for path in product(*toxicity.lattice(token), [("#", 0.0)]):
            words = "".join(letter for letter, _ in path).replace("#", " ").strip()
            costs[words] = min(cost(path), costs.get(words, math.inf))
        assert costs[toxicity.restore(token, model.ravel().tolist())] == pytest.approx(min(costs.values()), abs=1e-4)


def test_votes_match_a_plain_count(docs_of, prose):
    taught = [(i, prose(30, i, lang), lang, "a") for i in range(40) for lang in ("de", "en")]
    counts = {lang: Counter() for lang in ("de", "en")}
    for _, text, lang, _ in taught:
        for word in text.split():
            counts[lang][word] += 1
            counts[lang].update(g for n in language.ORDERS for g in language.grams(word, n))
    seen = {f for f in counts["de"] | counts["en"] if counts["de"][f] + counts["en"][f] >= 3}
    kind = {f: f[0] if f[0].isdigit() else "" for f in seen}
    sums = {(lang, k): sum(n for f, n in counts[lang].items() if kind.get(f) == k) for lang in counts for k in {*kind.values()}}

    def vote(word, lang):
        for found in ([word], *(language.grams(word, n) for n in language.ORDERS)):
            if known := [f for f in found if f in seen]:
                return np.mean([math.log((counts[lang][f] + 0.1) / (sums[lang, kind[f]] + 1)) for f in known])
        return 0.0

    texts = ["the", "unsichtbar\nist", prose(9, 77, "en") + "\n" + prose(5, 78, "de"), prose(12, 79, "de"), "qqq xx"]
    asked = docs_of([(i, t, None, None) for i, t in enumerate(texts)])
    predict = language.language_model(docs_of(taught))
    for r in asked.select("doc_id", predict("text").alias("p")).collect():
        words = texts[r.doc_id].split()
        total = {lang: sum(vote(w, lang) for w in words) / math.sqrt(len(words)) for lang in counts}
        best = max(total, key=total.get)
        assert r.p.lang == best or math.isclose(*total.values())
        assert r.p.score == pytest.approx(1 / sum(math.exp(t - total[best]) for t in total.values()), abs=1e-4)


@pytest.mark.parametrize("text, words", [("½ ² ①", []), ("हिन्दी में", ["हिन्दी", "में"]), ("e\u0301te\u0301 x9y", ["e\u0301te\u0301", "x", "y"]), ("\u0301", [])])
def test_words_are_letters_and_their_marks(text, words):
    assert language.WORDS.findall(text) == words
    assert language.decide(text, language.Votes([], np.zeros((0, 2))), ["a", "b"])[0] == ("a" if words else "und")


def test_coordinate_descent_reaches_the_optimum():
    """The same problem solved by plain projected gradient steps on the dual."""
    draw = np.random.default_rng(6)
    dense = draw.normal(size=(30, 8)) * (draw.random((30, 8)) < 0.6)
    sign = np.where(dense[:, 0] + 0.5 * draw.normal(size=30) > 0, 1, -1)
    cost = np.where(sign > 0, 0.7, 1.3)
    signed = dense * sign[:, None]
    products, dual = signed @ signed.T, np.zeros(30)
    for _ in range(50_000):
        dual = np.clip(dual + (1 - products @ dual) / np.linalg.norm(products, 2), 0, cost)
    rows = [np.flatnonzero(d) for d in dense]
    found = quality_classifier.dual_coordinate_descent(rows, [d[r] for d, r in zip(dense, rows, strict=True)], sign, cost, 2000)
    assert np.allclose(found[:8], dual @ signed, atol=1e-4) and not found[8:].any()


QUERIES = {
    "toxic": (toxicity.document_toxicity, 5, 0, 0.5),
    "quality": (quality_classifier.document_quality, 4, 2, 0.7),
    "lang": (language.document_languages, 4, 2, None),
}


@pytest.mark.parametrize("label", sorted(QUERIES))
def test_labels_of_the_held_out_fold_change_nothing(spark, docs_of, labelled, scratch, label):
    query, folds, held, least = QUERIES[label]
    docs, labels, _ = labelled
    is_held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held
    docs = docs.where("doc_id < 200").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    found = []
    for name, changed in (("as_is", False), ("changed", True)):
        other = is_held & F.lit(changed)
        docs.withColumn("lang", F.when(other, "zz").otherwise(F.col("lang"))).write.parquet(f"{scratch}/{name}/documents.parquet")
        flipped = [F.when(other, 1 - F.col(c)).otherwise(F.col(c)).alias(c) for c in ("toxic", "quality")]
        labels.select("doc_id", *flipped).write.parquet(f"{scratch}/{name}/labels.parquet")
        found.append(sorted(map(tuple, query(spark, f"{scratch}/{name}").collect())))
    assert found[0] == found[1] and len({row[2 if label == "lang" else 3] for row in found[0]}) > 1
    for row in found[0]:
        assert row[1] == (zlib.crc32(str(row[0]).encode()) % folds == held)
        assert least is None or row[3] == int(row[2] >= least)


def test_form_covers_the_whole_token():
    assert quality_classifier.form("Ab" + "c" * 100 + "!!!12") == "Xx!!0"


def test_quality_learns_the_form_of_poor_texts(spark, docs_of, prose):
    def text(i):
        return prose(60, i) if i % 3 else prose(60, i).upper().replace(" ", "!! ")

    docs = docs_of([(i, text(i), "en", "a") for i in range(240)] + [(999, None, None, None), (998, "", "", "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    found = scores(docs, quality_classifier.quality_model(docs, labels))
    held = [i for i in range(150, 240)]
    assert np.mean([(found[i] >= 0.7) == (i % 3 > 0) for i in held]) > 0.95
    assert 0 <= found[999] == found[998] <= 1
    only_good = quality_classifier.quality_model(docs, labels.where("quality = 1"))
    assert min(scores(docs, only_good).values()) > 0.99
    assert set(scores(docs, quality_classifier.quality_model(docs, labels.limit(0))).values()) == {0.5}
