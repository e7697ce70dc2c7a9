"""Randomised feed lines: the Spark verdicts equal a plain Python statement of the rules."""

import random
import re

from sectorwatch.sources import feed

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_verdict(file_name: str, line: str):
    name = file_name.lower()
    kind = "export" if name.endswith(".export.csv") else "mentions" if name.endswith(".mentions.csv") else None
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    if kind is None:
        return None, len(fields), "unknown_file"
    want, pos, pattern = (58, 30, DECIMAL) if kind == "export" else (16, 11, INTEGER)
    if len(fields) != want:
        return kind, len(fields), "field_count"
    value = fields[pos]
    if value != "" and not pattern.fullmatch(value):
        return kind, len(fields), "bad_number"
    return kind, len(fields), "ok"


NUMBERS = ["", "0", "7", "-3", "+12", "1.5", "-10.0", "10.25", "abc", "1e5", ".5", "5.", " 7", "NaN", "--1", "1.2.3"]
PLAIN = list('abc019 ".-')


def random_lines(seed: int, count: int):
    """Made-up feed lines generated for the test, with odd field counts and numbers."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        name = rng.choice(["1.export.CSV", "1.export.csv", "1.mentions.CSV", "1.gkg.csv"])
        n = rng.choice([15, 16, 17, 57, 58, 59, 1])
        fields = ["".join(rng.choice(PLAIN) for _ in range(rng.randint(0, 4))) for _ in range(n)]
        for pos in (11, 30):
            if pos < n:
                fields[pos] = rng.choice(NUMBERS)
        rows.append((name, "\t".join(fields) + rng.choice(["", "\r", "\r\r"])))
    return rows


def test_verdicts_match_the_rules(spark):
    rows = random_lines(20270110, 3000)
    df = spark.createDataFrame([(n, i, line) for i, (n, line) in enumerate(rows)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["kind"], r["field_count"], r["verdict"]) for r in feed.line_verdicts(df).collect()}
    for i, (n, line) in enumerate(rows):
        assert got[i] == expected_verdict(n, line), (n, repr(line))
    assert {v for _, _, v in got.values()} == {"ok", "field_count", "bad_number", "unknown_file"}
