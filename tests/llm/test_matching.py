"""Near duplicates, benchmark copies and nearest vectors against brute force."""

import math
import time
from itertools import combinations
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from sectorwatch.llm.components import connected_components
from sectorwatch.llm.decontamination import MASKS, aligned_overlap, benchmark_overlaps, distinct_overlaps, without_overlaps
from sectorwatch.llm.jaccard_join import near_duplicates, one_of_each_group
from sectorwatch.llm.neighbours import nearest
from sectorwatch.workspace import shared_root


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def smallest_linked(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    least = {}
    for n, (i, _) in enumerate(rows):
        least[find(n)] = min(i, least.get(find(n), i))
    return sorted((i, len(s), least[find(n)]) for n, ((i, _), s) in enumerate(zip(rows, sets)))


def test_near_duplicates_equal_all_pairs(spark, documents, rng):
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one Two"), (904, "ONE\ttwo"), (905, "one two three"), (903, "one Two")]
    for group in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([8, 40, 120]))]
        rows += [(1000 * group + k, " ".join(edited(rng, base, rng.randrange(0, 6)))) for k in range(rng.choice([1, 3, 25]))]
    found = near_duplicates(documents(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == smallest_linked(rows)


def test_one_document_of_each_group_stays(documents):
    copy = " ".join(f"w{n}" for n in range(30))
    rows = [(3, copy), (2, copy.upper()), (2, copy.upper()), (5, "alone"), (None, copy), (7, None), (8, "")]
    kept = one_of_each_group(documents(rows))
    assert kept.columns == documents([]).columns
    assert sorted((r["doc_id"], r["row_id"], r["set_id"]) for r in kept.collect()) == [(n, None, -1) for n in (2, 5, 7, 8)]
    assert one_of_each_group(documents([])).count() == 0


def test_masks_find_items_with_replaced_words():
    def hit(replaced, size):
        return any(all(m == "0" or at + k not in replaced for k, m in enumerate(mask)) for mask in MASKS for at in range(size - len(mask) + 1))

    assert all(hit({k}, 13) for k in range(13))
    assert all(hit(set(two), 18) for two in combinations(range(18), 2))


def test_benchmark_copies_with_replaced_words(spark, documents, rng):
    words = [f"q{n}" for n in range(40)]
    benchmark = spark.createDataFrame([(2, " ".join(words)), (1, " ".join(words)), (3, "a b c d e f g h i"), (4, "too short"), (5, None), (None, "")], "item_id long, text string")
    replaced = words[:10] + ["other"] + words[11:25]
    rows = [(1, "x y " + " ".join(words).upper() + " z"), (2, " ".join(replaced)), (3, " ".join(words[:9])), (4, "so a b c d e f g h i it is"),
            (5, "a b c d x f g h i"), (6, None), (7, ""), (8, "too short"), (9, "a b x d x f g h i"), (10, " ".join(w if n % 3 else "other" for n, w in enumerate(words)))]
    found = benchmark_overlaps(documents(rows), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 40, 40), (2, 1, 0, 25, 24), (4, 3, 1, 9, 9), (5, 3, 0, 9, 8)]
    in_blocks = benchmark_overlaps(documents(rows), benchmark, block_bytes=50).collect()
    assert sorted(in_blocks) == sorted(found)
    assert sorted(r["doc_id"] for r in without_overlaps(documents(rows), benchmark).collect()) == [3, 6, 7, 8, 9, 10]


def test_copies_are_reported_wherever_words_are_replaced(spark, documents):
    sizes = {8: 1, 9: 1, 12: 2, 13: 2, 15: 2, 18: 2}
    benchmark = spark.createDataFrame([(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in sizes], "item_id long, text string")
    copies = [(n, places) for n, most in sizes.items() for count in range(1, most + 1) for places in combinations(range(n), count)]
    rows = [(i, " ".join(["before", *("other" if k in places else f"q{n}x{k}" for k in range(n)), "after"])) for i, (n, places) in enumerate(copies)]
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(documents(rows), benchmark).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(copies)}


def test_overlaps_equal_all_alignments(spark, documents, rng):
    """Repetitive made-up texts: every alignment of every document with every item is compared."""
    draw = lambda size, kinds: [str(rng.randrange(kinds)) for _ in range(size)]
    items = [draw(30, 50), ["0"] * 40, ["0", "1"] * 15, draw(20, 3), ["a", "b", "c"] * 9]
    texts = [draw(9, 50) + items[n % 5][:26] + draw(9, 50) for n in range(15)] + [["0"] * 60, ["1", "0"] * 40, ["b", "c", "a"] * 20 + items[0], draw(60, 3)]
    hashed = lambda words: np.array([hash(w) for w in words])
    expected = []
    for doc, text in enumerate(texts):
        for item, own in enumerate(items):
            found = [aligned_overlap(hashed(own), hashed(text), start, 12) for start in range(1 - len(own), len(text))]
            expected += [(doc, item, first, last - first, equal) for equal, first, last in distinct_overlaps([o for o in found if o], len(text))]
    benchmark = spark.createDataFrame([(n, " ".join(own)) for n, own in enumerate(items)], "item_id long, text string")
    found = benchmark_overlaps(documents([(n, " ".join(text)) for n, text in enumerate(texts)]), benchmark).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_long_runs_of_one_word(spark, documents):
    benchmark = spark.createDataFrame([(1, "0 " * 400)], "item_id long, text string")
    start = time.monotonic()
    found = benchmark_overlaps(documents([(1, "0 " * 16_000), (2, "0 " * 600)]), benchmark).collect()
    assert time.monotonic() - start < 30
    assert sorted((r["doc_id"], r["n_words"]) for r in found) == [(1, 400)] * 40 + [(2, 200), (2, 400)]


def test_short_items_on_request(spark, documents):
    benchmark = spark.createDataFrame([(1, "so it is"), (2, "one"), (3, "")], "item_id long, text string")
    docs = documents([(1, "and so it is now"), (2, "so is it"), (3, "ONE"), (4, "")])
    assert benchmark_overlaps(docs, benchmark).count() == benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert sorted(map(tuple, benchmark_overlaps(docs, benchmark, least_item_words=1).collect())) == [(1, 1, 1, 3, 3), (3, 2, 0, 1, 1)]


def test_nearest_vectors_equal_brute_force(spark, rng):
    rows = [(n, [rng.gauss(n % 3, 1) for _ in range(20)]) for n in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 20), (304, [math.nan] * 20), (350, [None] * 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = {i: v for i, v in rows[:302]}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    expected = {(q, rank, c) for q in range(0, 302, 50) for rank, (_, c) in enumerate(sorted(
        (-round(cosine(good[q], v), 12), c) for c, v in good.items() if c != q)[:5], 1)}
    found = {(r["query_id"], r["rank"], r["vec_id"]) for r in nearest(vectors, F.col("vec_id") % 50 == 0).collect()}
    assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)
    assert nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_components_take_no_step_more_than_needed(spark, rng):
    """A chain, random links with repeats, and stars, which are components as they are."""
    def found(links):
        def steps():
            return len(list(Path(shared_root(spark).removeprefix("file:")).glob("sectorwatch/component-links-*")))

        before = steps()
        roots = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert len(roots) == len({r["node"] for r in roots})
        return {r["node"]: r["root"] for r in roots}, steps() - before

    links = [(n, n + 1) for n in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(45)]
    least = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    assert found(links)[0] == least
    assert found([(1, n) for n in range(2, 50)] + [(60, -5)]) == ({n: 1 for n in range(1, 50)} | {60: -5, -5: -5}, 1)
    assert found([]) == ({}, 1)
