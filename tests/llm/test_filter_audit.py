"""The filter audit against a plain replay of every order over every document."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sectorwatch.llm.filter_audit import filter_interactions

WORDS = " ".join(f"word{n}" for n in range(60))
SCHEMA = "doc_id long, text string, source string, part string, mask int"
#: Made up for the test: short, repetitive, shouting, marked and copied texts, nulls and odd white space.
ROWS = [
    (1, WORDS, "a", "x", 1), (2, WORDS, "a", "x", 1), (3, WORDS, "b", None, 2), (4, None, "a", "", 3), (5, "", "b", "", 3), (6, "", None, "", 3),
    (7, "spam " * 80, "a", "x", 1), (8, WORDS.upper(), "b", "x", 1), (9, WORDS + " 5%", "", "x", 1), (10, "A&B", "a", "x", 1),
    (11, "no break " * 55, "b", "x", 1), (12, "Été " + WORDS, "b", "x", 1), (13, "A&B", "b", "x", 1), (13, "A&B", "b", "x", 1), (None, WORDS, "a", "x", 1),
]
LABELS = [(1, 1, 0), (2, 1, 1), (7, 0, 1), (8, 1, None), (8, 0, 1), (99, 1, 1), (None, 1, 1)]


def replayed(rows, labels) -> set[tuple]:
    texts = [(doc, text or "", part or "") for doc, text, part, *_ in rows]
    good, toxic = ({doc for doc, *marks in labels if doc is not None and marks[k] == 1} for k in (0, 1))
    fails = []
    for doc, text, _ in texts:
        words = text.encode().split()
        capitals = sum("A" <= c <= "Z" for c in text)
        copy = doc is not None and any(d is not None and d < doc and t == text for d, t, _ in texts)
        fails.append({x for x, yes in zip("ABCDE", (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text),
                                                    any(c in "#$%&*|" for c in text), copy)) if yes})
    out = []
    for part in {p for *_, p in texts}:
        own = [(doc, failed) for (doc, _, p), failed in zip(texts, fails) if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [doc for doc, failed in left if letter in failed]
                failing = sum(letter in failed for _, failed in own)
                left = [(doc, failed) for doc, failed in left if letter not in failed]
                out.append((part, "".join(order), step, letter, len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in own),
                            sum(d in good for d in gone), sum(d in toxic for d in gone)))
    total = {}
    for part, _, _, letter, _, removed, *_ in out:
        total[part, letter] = total.get((part, letter), 0) + removed
    return {(*row[:3], *row[4:], total[row[0], row[3]]) for row in out}


def test_every_order_equals_a_replay(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_interactions(spark.createDataFrame(ROWS, SCHEMA), labels).collect()
    assert len(found) == 3 * 600
    assert {tuple(r) for r in found} == replayed([(r[0], r[1], r[2]) for r in ROWS], LABELS)


@pytest.mark.parametrize("labelled", [True, False])
def test_empty_tables(spark, labelled):
    documents = spark.createDataFrame([] if labelled else ROWS[:2], SCHEMA)
    labels = spark.createDataFrame(LABELS if labelled else [], "doc_id long, quality int, toxic int")
    out = filter_interactions(documents, labels)
    assert out.count() == (0 if labelled else 600)
    assert out.agg(F.sum("good_lost")).first()[0] == (None if labelled else 0)
