import random

import pytest

SYLLABLES = {
    "en": "the th ing er on an re he in ed nd ha at en es or".split(),
    "de": "ein sch ung ver ich keit zu der auf ß ü ge be ach".split(),
}


@pytest.fixture(scope="session")
def prose():
    """Texts of made-up words for the tests: ``prose(n, seed, lang)`` has ``n`` words."""

    def make(n: int, seed: int, lang: str = "en") -> str:
        draw = random.Random(f"{lang}{seed}")
        parts = SYLLABLES[lang]
        return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from ``(doc_id, text, lang, source)``, with columns that clash
    with names the operators use."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string"
        df = spark.createDataFrame(rows, schema)
        extra = ("score", "size", "label", "copies", "component_id", "place")
        return df.selectExpr("*", *(f"'own' AS {name}" for name in extra))

    return make
