"""Structure repair against trying every sequence of edits. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fillscope.llm.turn_repair import BLANKS, repair, repair_report

AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults_of(rows):
    seen = set()
    for _, role, text in rows:
        said = text.rstrip(BLANKS)
        yield "b" if not said else "d" if (role, text) in seen else "" if said[-1] in ".!?" else "t"
        seen.add((role, text))


def cheapest(ways):
    """Per state, all ways that cost least: ``(cost, audit, turns)``."""
    return {state: {w for w in found if w[0] == min(found)[0]} for state, found in ways.items() if found}


def with_insertions(ways):
    ways = defaultdict(set, {k: set(v) for k, v in ways.items()})
    for _ in range(3):
        for state, found in list(ways.items()):
            role = AFTER[state]
            ways[role[0]] |= {(cost + 2, audit + "I", (*turns, (role, ""))) for cost, audit, turns in found}
    return cheapest(ways)


def expected(rows):
    ways, faults = {"": {(0, "", ())}}, list(faults_of(rows))
    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = defaultdict(set)
        for state, found in with_insertions(ways).items():
            for cost, audit, turns in found:
                after[state].add((cost + 3, audit + "D", turns))
                if fault in ("b", "d"):
                    continue
                short, new = fault == "t", AFTER[state]
                after[new[0]].add((cost + 2 + short, audit + "R", (*turns, (new, text))))
                if role[:1] == new[0] or (state, role[:1]) == ("", "s"):
                    after[role[:1]].add((cost + short, audit + "K", (*turns, (role, text))))
        ways = cheapest(after)
    ways = with_insertions(ways)
    cost, audit, turns = min(w for state in ("", "a") for w in ways.get(state, ()))
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in "bdt"),
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


@pytest.mark.parametrize("segment_rows", [2, 4096])
def test_repairs_are_the_cheapest(spark, segment_rows):
    draw = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "User", "", None]
    texts = ["Yes.", "No", "é!", "", " \t", None, "why?", "a\nb.", "x" * 70 + ".", "x" * 70 + "!"]
    table = [
        (conv, draw.choice([None, *range(6)]), draw.choices(roles, [6, 6, 2, 1, 1, 1, 1])[0], draw.choice(texts))
        for conv in [None, *range(60)] for _ in range(draw.randint(1, 9))
    ]
    table += [(100, i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(40)] + [(101, 0, "user", "Hi.")] * 30
    rows = spark.createDataFrame(table, "conv_id long, turn long, role string, text string")
    rows = rows.selectExpr("*", "1 AS segment", "2 AS copies", "'own' AS fault").repartition(4)
    ids = rows.select("conv_id").union(spark.range(999, 1000).toDF("conv_id"))
    found = {r[0]: tuple(r)[1:] for r in repair_report(repair(rows, segment_rows), ids).collect()}
    convs = defaultdict(list)
    for conv, turn, role, text in table:
        convs[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for rows in convs.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    want = {conv: expected(rows) for conv, rows in convs.items()}
    assert found == want | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repaired_turns_alternate(spark):
    rows = [(1, 3, "assistant", "Fine."), (1, 1, "user", "How are"), (1, 2, "user", "How are you?"), (1, 9, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (piece,) = repair(df).collect()
    assert piece.audit == "DKKD" and [tuple(t) for t in piece.turns] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert repair(df.limit(0)).count() == 0 == repair_report(repair(df.limit(0)), df.limit(0)).count()
