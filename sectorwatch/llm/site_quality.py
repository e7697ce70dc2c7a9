"""Keeps or rejects documents by their own evidence and by the sites they come from.

A small classifier, fitted on a bounded sample of labelled rows, gives each document the odds of being of
low quality and of being toxic. Hierarchical empirical Bayes then adds what all documents of a
site and of its sections say: a section's rate is shrunk towards its site's, and a site's towards the
rate of all documents, by a number of pseudo-documents that is estimated from how much
rates differ between sites. A site with few documents therefore stays near the global rate.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.hashing import WordHasher, text_slices
from sectorwatch.llm.tables import received, sent, stored, unused_name

WORD_BITS = 20
STEM_BYTES = 5
LEAST_SURPRISE = 25.0
#: Text that a task measures at once; that needs some forty times as much memory.
SLICE_BYTES = 2 << 20
SAMPLE_ROWS = 20_000
SAMPLE_CHARS = 30_000_000
FAULTS = ("low_quality", "toxic")
LEAST_STRENGTH, MOST_STRENGTH = 10.0, 1e6
_KINDS = np.full(256, 4, np.uint8)  # 0 letters, 1 digits, 2 white space, 3 common punctuation, 4 other signs
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
_KINDS[list(b"0123456789")] = 1
_KINDS[list(b" \t\n\v\f\r")] = 2
_KINDS[list(b".,;:!?'\"()-")] = 3


SEPARATORS = bytes(n for n in range(128) if _KINDS[n])


class Measured:
    """What the classifier sees of a text: numbers about its form, and buckets of its words and their stems."""

    def __init__(self, texts: pa.Array, hasher: WordHasher) -> None:
        words, self.bounds = hasher.words(texts)
        stems, _ = hasher.words(texts, STEM_BYTES)
        self.marks = [(x >> np.uint64(64 - WORD_BITS)).astype(np.int64) for x in (words, stems)]
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        kinds, offsets = _KINDS[data], offsets - offsets[0]
        size, n = np.maximum(np.diff(offsets), 1), np.diff(self.bounds)
        shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[offsets]) / size for k in (1, 3, 4)]
        capitals = np.diff(np.concatenate([[0], np.cumsum((data > 64) & (data < 91))])[offsets]) / size
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(self.bounds, self.bounds[1:])]) / np.maximum(n, 1)
        self.form = np.column_stack([*np.sqrt(shares), np.sqrt(capitals), np.log1p(n), distinct, size / np.maximum(n, 1) / 10, n == 0])


class Occurrences:
    """How often which text has which word bucket, for a few texts at a time."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, buckets: np.ndarray, bounds: np.ndarray, first: int) -> None:
        owner = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        pairs, counts = np.unique((owner << WORD_BITS) + buckets, return_counts=True)
        self.parts.append(((pairs >> WORD_BITS).astype(np.int32), (pairs & ((1 << WORD_BITS) - 1)).astype(np.int32), counts.astype(np.int32)))

    def marks(self, faulty: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Weight of each bucket: how much more often faulty texts have it, 0 unless chance hardly explains that."""
        share = min(max(faulty[used].mean() if used.any() else 0, 1e-6), 1 - 1e-6)
        seen, bad = np.zeros(1 << WORD_BITS), np.zeros(1 << WORD_BITS)
        for text, bucket, _ in self.parts:
            seen += np.bincount(bucket, used[text], 1 << WORD_BITS)
            bad += np.bincount(bucket, (used * faulty)[text], 1 << WORD_BITS)
        good = seen - bad
        surprise = 2 * (bad * np.log(np.maximum(bad, 1e-9) / np.maximum(seen * share, 1e-9))
                        + good * np.log(np.maximum(good, 1e-9) / np.maximum(seen * (1 - share), 1e-9)))
        odds = np.log((bad + 0.5) / (good + 0.5) * (1 - share) / share)
        return np.where((surprise > LEAST_SURPRISE) & (odds > 1.5), odds, 0).astype(np.float32)

    def hits(self, weights: np.ndarray, texts: int) -> np.ndarray:
        """Sum of the weights of each text's words."""
        return sum(np.bincount(text, weights[bucket] * count, texts) for text, bucket, count in self.parts)


class Classifier:
    """Logistic regression per fault, on a text's form and on the words and stems that mark the fault."""

    def __init__(self, texts: pa.Array, faults: np.ndarray) -> None:
        hasher, found, forms, sizes = WordHasher(SEPARATORS), [Occurrences(), Occurrences()], [], []
        for first, part in text_slices(texts, 1 << 20):
            seen = Measured(part, hasher)
            forms.append(seen.form)
            sizes.append(np.diff(seen.bounds))
            for own, buckets in zip(found, seen.marks):
                own.add(buckets, seen.bounds, first)
        form, sizes = np.concatenate(forms), np.concatenate(sizes)
        self.mean, self.scale = form.mean(0), form.std(0) + 1e-3
        self.marks, self.weights = [], []
        even, every = np.arange(len(texts)) % 2 == 0, np.ones(len(texts), bool)
        for y in faults.T.astype(float):
            # Marks are taken from one half and weighed on the other, so that chance marks earn no trust.
            odd_marked, even_marked = (self._inputs(form, sizes, [x.hits(x.marks(y, half), len(y)) for x in found]) for half in (~even, even))
            self.weights.append(self._fit(np.where(even[:, None], odd_marked, even_marked), y))
            every_mark = [x.marks(y, every) for x in found]
            self.marks.append([(np.flatnonzero(m), m[m > 0]) for m in every_mark])

    def _inputs(self, form: np.ndarray, sizes: np.ndarray, hits: list[np.ndarray]) -> np.ndarray:
        shares = [10 * np.sqrt(h / np.maximum(sizes, 1)) for h in hits]
        return np.column_stack([np.ones(len(form)), (form - self.mean) / self.scale, *map(np.log1p, hits), *shares])

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
        """Newton's method with a quadratic penalty on all weights but the first."""
        w, ridge = np.zeros(x.shape[1]), penalty * np.diag([1e-3, *np.ones(x.shape[1] - 1)])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
            w = w + step
            if np.abs(step).max() < 1e-6:
                break
        return w

    def log_odds(self, texts: pa.Array, hasher: WordHasher) -> np.ndarray:
        """Log odds of each fault, by text and fault."""
        seen = Measured(texts, hasher)
        odds = []
        for marks, weights in zip(self.marks, self.weights):
            hits = []
            for (marked, values), buckets in zip(marks, seen.marks):
                table = np.zeros(1 << WORD_BITS, np.float32)
                table[marked] = values
                hits.append(np.diff(np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])[seen.bounds]))
            odds.append(self._inputs(seen.form, np.diff(seen.bounds), hits) @ weights)
        return np.clip(np.column_stack(odds), -20, 20)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    if len(rows):
        rows = rows.sort_by("doc_id").combine_chunks()
        model = Classifier(rows["text"].chunk(0), np.column_stack([rows[f].to_numpy() for f in FAULTS]))
        yield pa.record_batch([pa.array([cloudpickle.dumps(model)])], ["model"])


def fitted(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> Classifier | None:
    """A classifier from at most sample_rows labelled documents of about sample_chars characters, drawn by a hash of doc_id.

    One task fits it. Of a text longer than a hundredth of sample_chars, fitting sees only that much; judging sees
    all. Labels with nulls are left out. None if no labelled document has a text.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 0).alias(FAULTS[0]), (F.col("toxic") == 1).alias(FAULTS[1]))
             .dropna().dropDuplicates(["doc_id"]))
    known = known.sort(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = (documents.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.substring("text", 1, max(1, sample_chars // 100)).alias("text"))
            .join(F.broadcast(known), "doc_id"))
    rows = stored(rows, "labelled-sample")
    chars = rows.agg(F.sum(F.length("text"))).first()[0]
    if not chars:
        return None
    share = min(10_000, 10_000 * sample_chars // chars)
    model = (rows.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10_000)) < share).repartition(1)
             .mapInArrow(_fit_sample, "model binary").first())
    return pickle.loads(model[0]) if model else None


def _scores(classifier, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = received(classifier), WordHasher(SEPARATORS)
        for batch in batches:
            odds = np.full((len(batch), len(FAULTS)), -20.0)
            for first, texts in text_slices(batch["text"], SLICE_BYTES) if model else ():
                odds[first:first + len(texts)] = model.log_odds(texts, hasher)
            yield pa.record_batch([*(batch[c] for c in columns), *(pa.array(x) for x in np.ascontiguousarray(odds.T))],
                                  [*columns, *(f"odds_{f}" for f in FAULTS)])
    return run


def scored(documents: DataFrame, classifier, columns: list[str]) -> DataFrame:
    """The named columns of documents with the log odds of each fault; classifier is a sent Classifier or None."""
    schema = documents.select(columns).withColumns({f"odds_{f}": F.lit(0.0) for f in FAULTS}).schema
    return documents.mapInArrow(_scores(classifier, columns), schema)


def _rate(column: str) -> str:
    return f"1 / (1 + exp(-{column}))"


def _strength(rates: DataFrame, fault: str, own: str, above: str) -> float:
    """Pseudo-documents of the prior, from how far group rates lie from the rate above beyond chance."""
    row = rates.agg(F.sum(F.expr(f"n * pow({own} / n - {above}, 2)")).alias("spread"), F.count("*").alias("groups"),
                    F.sum("n").alias("n"), F.avg(F.expr(f"{above} * (1 - {above})")).alias("chance")).first()
    if not row["n"] or row["chance"] <= 0:
        return MOST_STRENGTH
    between = max((row["spread"] - row["groups"] * row["chance"]) / row["n"], 0)
    return float(min(max(row["chance"] / between - 1, LEAST_STRENGTH), MOST_STRENGTH)) if between else MOST_STRENGTH


def section_evidence(scores: DataFrame) -> DataFrame:
    """(site, section) with the log odds that each section adds to a document's own, by fault.

    scores has site, section and the log odds of scored. Only sums per section are shuffled, so a site
    may hold any share of the documents.
    """
    sections = stored(scores.groupBy("site", "section").agg(
        F.count("*").alias("n"), *(F.sum(F.expr(_rate(f"odds_{f}"))).alias(f) for f in FAULTS)), "section-rates")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), *(F.sum(f).alias(f) for f in FAULTS))
    total = sections.agg(F.sum("n").alias("n"), *(F.sum(f).alias(f) for f in FAULTS)).first()
    for fault in FAULTS:
        overall = min(max((total[fault] or 0) / (total["n"] or 1), 1e-9), 1 - 1e-9)
        sites = sites.withColumn("overall", F.lit(overall))
        weight = _strength(sites, fault, fault, "overall")
        sites = sites.withColumn(f"site_{fault}", (F.lit(weight) * overall + F.col(fault)) / (F.lit(weight) + F.col("n"))).withColumn(f"all_{fault}", F.lit(overall))
    joined = sections.join(sites.select("site", *(f"{k}_{f}" for f in FAULTS for k in ("site", "all"))), "site")
    for fault in FAULTS:
        weight = _strength(joined, fault, fault, f"site_{fault}")
        rate = (F.lit(weight) * F.col(f"site_{fault}") + F.col(fault)) / (F.lit(weight) + F.col("n"))
        joined = joined.withColumn(f"adds_{fault}", F.ln(rate / (1 - rate)) - F.ln(F.col(f"all_{fault}") / (1 - F.col(f"all_{fault}"))))
    return stored(joined.select("site", "section", *(f"adds_{f}" for f in FAULTS)), "section-evidence")


def _name(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judged(documents: DataFrame, labels: DataFrame, columns: list[str], site: str = "source", section: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """The named columns of documents with p_low_quality, p_toxic and keep: neither is more likely than not.

    labels has doc_id, quality (0 is low) and toxic (1 is toxic). site and section name the columns that
    tell where a document comes from; null counts as an empty name. Null and empty texts are judged
    as texts without words. Without any labelled text nothing is rejected. Every row of documents,
    repeated ones too, gets one row. Texts are scored once; the scores are stored with the named columns.
    """
    model = sent(documents.sparkSession, fitted(documents.select(F.col(doc_id).alias("doc_id"), "text"), labels))
    names = {unused_name(documents, "site"): "site", unused_name(documents, "section"): "section"}
    own = documents.withColumns({"text": F.col("text").cast("string"), **dict(zip(names, map(_name, (site, section))))})
    scores = stored(scored(own, model, [*columns, *names]), "scores")
    evidence = section_evidence(scores.select(*(F.col(own).alias(name) for own, name in names.items()), *(f"odds_{f}" for f in FAULTS)))
    out = scores.join(evidence.withColumnsRenamed({name: own for own, name in names.items()}), [*names])
    chances = {f"p_{f}": F.expr(_rate(f"(odds_{f} + adds_{f})")) for f in FAULTS}
    return out.select(*columns, *(c.alias(n) for n, c in chances.items())).withColumn(
        "keep", (F.col(f"p_{FAULTS[0]}") <= 0.5) & (F.col(f"p_{FAULTS[1]}") <= 0.5))
