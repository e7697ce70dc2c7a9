"""Files to fetch and month coverage against a plain reading of the manifest and the archives."""

import io
import re
import zipfile
from calendar import monthrange
from datetime import datetime, timedelta

import pytest

from sectorwatch.operators.coverage import files_to_fetch, month_coverage
from sectorwatch.plans import insights
from sectorwatch.sources import tables


def state(content, member) -> str | None:
    try:
        z = zipfile.ZipFile(io.BytesIO(bytes(content or b"")))
        if member not in z.namelist():
            return "missing_member"
        z.read(member)
    except Exception:
        return "unreadable"


def read_plainly(lines, archives):
    files = {(kind, re.findall(r"\d+", line)[-1]) for line in lines if re.search(r"\d", line) for kind in ("export", "mentions") if kind in line}
    states = {(kind, stamp): [state(content, f"{stamp}.{kind}.CSV") for path, content in archives if path.endswith(f"/{stamp}.{kind}.CSV.zip")] for kind, stamp in files}
    missing = {(kind, stamp, f"{stamp}.{kind}.CSV.zip", "not_fetched" if not found else "missing_member" if "missing_member" in found else "unreadable")
               for (kind, stamp), found in states.items() if int(stamp[:6]) >= 201907 and None not in found}
    times = {}
    for kind, stamp in files:
        if re.fullmatch(r"\d{10}(00|15|30|45)00", stamp):
            try:
                times[kind, datetime.strptime(stamp, "%Y%m%d%H%M%S")] = None in states[kind, stamp]
            except ValueError:
                pass
    covered = set()
    for month in {time.replace(day=1, hour=0, minute=0) for _, time in times}:
        quarters = [month + timedelta(minutes=15 * n) for n in range(96 * monthrange(month.year, month.month)[1])]
        for kind in ("export", "mentions"):
            there = "".join("x" if (kind, q) in times else " " for q in quarters)
            covered.add((f"{month:%Y%m}", kind, len(quarters), there.count("x"), sum(times.get((kind, q), False) for q in quarters), max(map(len, there.split("x")))))
    return missing, covered


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_a_plain_reading(spark, data_dir, folder):
    root = str(data_dir / folder)
    lines = [r["line"] for r in tables.feed_manifest(spark, root).collect()]
    missing, covered = read_plainly(lines, [(r["path"], r["content"]) for r in tables.feed_archives(spark, root).collect()])
    assert sorted(map(tuple, insights.files_to_fetch(spark, root).collect())) == sorted(missing) and missing
    assert sorted(map(tuple, insights.feed_month_coverage(spark, root).collect())) == sorted(covered) and covered


def test_stamps_and_archives_out_of_order(spark):
    """Made-up lines and archives: odd stamps, both kinds on a line, a bad copy beside a good one, and no content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("20200229234500.export.CSV", "line")
    good = buffer.getvalue()
    lines = ["1 x http://f/20200229234500.export.CSV.zip", "1 x http://f/20200201000000.mentions.export.CSV.zip", "2 x /20200230000000.export", "3 x /20200201000700.export",
             "# comment", "", "4 /20200201001500.gkg", "5 /20200201003000.mentions", "5 /20200201003000.mentions", "6 export 12"]
    archives = [("a/20200229234500.export.CSV.zip", b"damaged"), ("b/20200229234500.export.CSV.zip", good), ("20200201003000.mentions.CSV.zip", good),
                ("c/20200201000000.export.CSV.zip", good), ("c/20200201000000.mentions.CSV.zip", None)]
    manifest = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    fetched = spark.createDataFrame([(p, c if c is None else bytearray(c)) for p, c in archives], "path string, content binary")
    missing, covered = read_plainly(lines, archives)
    assert {tuple(r) for r in files_to_fetch(manifest, fetched, 201907).collect()} == missing
    assert {tuple(r) for r in month_coverage(manifest, fetched).collect()} == covered
    assert month_coverage(manifest.limit(0), fetched).count() == files_to_fetch(manifest.limit(0), fetched, 201907).count() == 0
