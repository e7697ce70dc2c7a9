"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sectorwatch.llm import lexical_search
from sectorwatch.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scored(documents, items, most=20) -> list[tuple]:
    counted = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in documents if doc is not None]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in items:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        found = []
        for (doc, c), size in zip(counted, sizes):
            m = 100 - 25 + (25 * size * n) // total if total else 0
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
                        for t, times in terms.items() if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return out


def tables(seed: int, rows: int) -> tuple[list, list]:
    """Made-up texts: common and rare words, copies, long and empty texts, odd signs."""
    rng = np.random.default_rng(seed)
    words = [f"w{k}" for k in range(400)] + ["Été", "the", "THE", "x_y", "a-b", "日本"]
    chances = 1 / np.arange(1, len(words) + 1)
    draw = lambda size: " ".join(rng.choice(words, size, p=chances / chances.sum()))
    documents = [(int(k), draw(rng.integers(0, 90))) for k in rng.permutation(rows)]
    documents += [(rows + k, documents[3][1]) for k in range(60)] + [(9 * rows, None), (None, "the w1"), (9 * rows + 1, draw(9000)), (9 * rows + 1, "the the")]
    return documents, [(k, draw(30)) for k in range(12)] + [(50, None), (51, "w399 w399 w398"), (52, "unseen words"), (53, "")]


@pytest.mark.parametrize("shard_documents", [1 << 16, 1])
def test_ranks_equal_full_scoring(spark, monkeypatch, shard_documents):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard_documents)
    documents, items = tables(3, 5000)
    found = ranked_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == scored(documents, items)


@pytest.mark.parametrize("documents", [[], [(1, "a b")]])
def test_empty_tables(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    assert ranked_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert ranked_documents(docs, spark.createDataFrame([(1, "b c")], "item_id long, text string")).count() == len(documents)
