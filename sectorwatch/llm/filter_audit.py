"""Shows how corpus filters interact: what each removes after every choice of filters before it.

One pass over the documents tells which filters each one fails. Documents of a part that fail the same
filters are alike in every order, so they are counted as one mask cell, at most 32 per part. A recursive
query then extends each sequence of filters by every unused one and reads that step's figures off the
cells. Its work depends on the number of parts, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.llm.tables import stored

#: Letter and bit of each filter, with what a failing text looks like.
FILTERS = {
    "A": 1,   # under 50 words
    "B": 2,   # under 65 distinct words in 100
    "C": 4,   # over 5 capitals A-Z in 100 characters
    "D": 8,   # holds one of # $ % & * |
    "E": 16,  # repeats the text of a document with a smaller doc_id
}
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUATIONS = bytes(range(128, 192))


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text in UTF-8 fails; words end at ASCII white space."""
    words = text.split()
    letters = len(text) - len(text.translate(None, CAPITALS))
    return (FILTERS["A"] * (len(words) < 50)
            | FILTERS["B"] * (100 * len(set(words)) < 65 * len(words))
            | FILTERS["C"] * (100 * letters > 5 * len(text.translate(None, CONTINUATIONS)))
            | FILTERS["D"] * (len(text.translate(None, SIGNS)) < len(text)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, digests = np.empty(len(batch), np.int32), []
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            content = text.as_py()
            masks[row] = failed_filters(content)
            digests.append(sha256(content).digest())
        yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(masks), pa.array(digests, pa.binary())],
                              ["doc_id", "part", "mask", "digest"])


def mask_cells(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, n, good, toxic): documents of a part that fail exactly the filters in mask.

    good and toxic count those with a label of quality 1 and of toxic 1. Copies are told by their
    digest; only the smallest doc_id of each digest is joined back, so no task holds a group of copies.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = stored(rows.mapInArrow(_measured, "doc_id long, part string, mask int, digest binary"), "failed-filters")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
            .groupBy("part", (F.col("mask") + F.when(copy, FILTERS["E"]).otherwise(0)).alias("mask"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


_FILTER_LIST = ", ".join(f"named_struct('letter', '{letter}', 'bit', {bit})" for letter, bit in FILTERS.items())
#: Each level applies one more filter to every sequence; applied holds the bits of those before it. A document is
#: removed by the first filter that it fails.
INTERACTIONS = f"""
WITH RECURSIVE steps(part, filter_order, applied, emitted) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<step: int, filter: string, kept: bigint, removed: bigint,
                                                     redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
    FROM {{cells}}
  UNION ALL
    SELECT part, filter_order || next.letter, applied | next.bit, emitted || array(named_struct(
        'step', length(filter_order) + 1,
        'filter', next.letter,
        'kept', aggregate(left_over, 0L, (s, c) -> s + IF(c.mask & next.bit = 0, c.n, 0L)),
        'removed', aggregate(left_over, 0L, (s, c) -> s + IF(c.mask & next.bit > 0, c.n, 0L)),
        'redundant', aggregate(cells, 0L, (s, c) -> s + IF(c.mask & applied > 0 AND c.mask & next.bit > 0, c.n, 0L)),
        'unique_fails', aggregate(cells, 0L, (s, c) -> s + IF(c.mask = next.bit, c.n, 0L)),
        'good_lost', aggregate(left_over, 0L, (s, c) -> s + IF(c.mask & next.bit > 0, c.good, 0L)),
        'toxic_lost', aggregate(left_over, 0L, (s, c) -> s + IF(c.mask & next.bit > 0, c.toxic, 0L))))
    FROM (SELECT steps.*, parts.cells, filter(parts.cells, c -> c.mask & steps.applied = 0) AS left_over,
                 explode(filter(array({_FILTER_LIST}), f -> f.bit & steps.applied = 0)) AS next
          FROM steps JOIN {{cells}} AS parts ON steps.part = parts.part)
)
SELECT part, filter_order, inline(emitted) FROM steps WHERE length(filter_order) = {len(FILTERS)} LIMIT ALL
"""


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does to the part's documents.

    The columns are part, filter_order (letters of FILTERS), step (from 1), kept (documents left after the step),
    removed (by it), redundant (failing its filter, but removed earlier), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed ones with such a label), and shapley (what the filter
    removes, summed over all orders). All orders appear, with zeros where nothing is removed.

    Null texts count as empty, and a null part as an empty name. A row without a doc_id is no copy, and neither are rows
    that repeat one doc_id with one text. A document counts as good or toxic if any of its labels says
    so. Empty documents give no rows; further columns are ignored.
    """
    cells = mask_cells(documents, labels, part).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    steps = documents.sparkSession.sql(INTERACTIONS, cells=stored(cells, "mask-cells"))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
