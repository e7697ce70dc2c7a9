"""Jobs without expected-result SQL, checked against exact or brute-force versions."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sectorwatch.plans import ingest, summaries
from sectorwatch.sources import tables


@pytest.mark.parametrize("tables_dir", ["sf0.001", "odd"])
def test_sketch_count_within_tolerance(spark, data_dir, tables_dir):
    root = str(data_dir / tables_dir)
    keys = ["state", "Year", "MonthYear", "Actor1Type1Code"]
    approx = summaries.sector_summary_approx(spark, root)
    exact = summaries.sector_summary(spark, root)
    e = exact.select(*[F.col(k).alias(f"e_{k}") for k in keys], F.col("events_count").alias("exact"),
                     F.col("GoldsteinScale_norm_sum").alias("exact_impact"))
    on = [approx[k].eqNullSafe(e[f"e_{k}"]) for k in keys]
    both = approx.join(e, on, "full_outer")
    rows = both.collect()
    assert rows
    assert all(r["events_count"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        assert abs(r["events_count"] - r["exact"]) <= max(3, 0.2 * r["exact"])
        assert r["GoldsteinScale_norm_sum"] == r["exact_impact"] or \
            abs(r["GoldsteinScale_norm_sum"] - r["exact_impact"]) < 1e-9


@pytest.mark.parametrize("tables_dir", ["sf0.001", "odd"])
def test_source_reach_against_exact_counts(spark, data_dir, tables_dir):
    root = str(data_dir / tables_dir)
    ev, mt = tables.events(spark, root), tables.mentions(spark, root)
    q = summaries.qualified_events(spark, root).select(
        "GLOBALEVENTID", "state", F.to_date("MonthYear", "yyyyMM").alias("monthyear"))
    pairs = q.join(mt, "GLOBALEVENTID")
    exact = pairs.select("state", "monthyear", *mt.columns).distinct().groupBy("state", "monthyear") \
        .agg(F.count(F.lit(1)).alias("exact_mentions"),
             F.count_distinct("MentionSourceName").alias("exact_sources")).select(
        F.col("state").alias("e_state"), F.col("monthyear").alias("e_month"), "exact_mentions", "exact_sources")
    approx = summaries.approx_source_reach(spark, root)
    on = [approx["state"].eqNullSafe(exact["e_state"]), approx["monthyear"].eqNullSafe(exact["e_month"])]
    got = approx.join(exact, on, "full_outer").collect()
    assert got
    for r in got:
        assert r["mentions"] == r["exact_mentions"]
        assert abs(r["sources"] - r["exact_sources"]) <= max(3, 0.15 * r["exact_sources"])
    assert ev.count() > 0


def brute_force_members(rows):
    lines, bad = [], {}
    for path, content in rows:
        member = path.rsplit("/", 1)[-1][:-len(".zip")]
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            names = z.namelist()
        except zipfile.BadZipFile:
            bad[path] = "unreadable"
            continue
        if member not in names:
            bad[path] = "missing_member"
            continue
        text = z.read(member).decode("utf-8", errors="replace").split("\n")
        if text and text[-1] == "":
            text.pop()
        lines += [(path, i + 1, t) for i, t in enumerate(text)]
    return sorted(lines), bad


@pytest.mark.parametrize("tables_dir", ["sf0.001", "odd"])
def test_archive_jobs_match_python_zip_reading(spark, data_dir, tables_dir):
    root = str(data_dir / tables_dir)
    rows = [(r["path"], bytes(r["content"])) for r in tables.feed_archives(spark, root).collect()]
    want_lines, want_bad = brute_force_members(rows)
    got_lines = sorted(tuple(r) for r in ingest.archive_extract(spark, root).collect())
    assert got_lines == want_lines
    assert dict(tuple(r) for r in ingest.bad_archives(spark, root).collect()) == want_bad


def test_ingest_stores_selected_members_by_kind_and_stamp(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = [(r["path"], bytes(r["content"])) for r in tables.feed_archives(spark, root).collect()]
    chosen = {(r["kind"], r["stamp"]) for r in ingest.manifest_select(spark, root, "2019-07").collect()}
    want_lines, _ = brute_force_members(rows)
    want = sorted((p.rsplit("/", 1)[-1].split(".")[1], p.rsplit("/", 1)[-1].split(".")[0], n, t)
                  for p, n, t in want_lines
                  if (p.rsplit("/", 1)[-1].split(".")[1], p.rsplit("/", 1)[-1].split(".")[0]) in chosen)
    got = sorted(tuple(r) for r in ingest.ingest_feed_archives(spark, root, "2019-07").collect())
    assert got == want and got


def test_archive_stream_stores_every_good_member(spark, data_dir):
    from sectorwatch.plans import streams

    root = str(data_dir / "sf0.001")
    rows = [(r["path"], bytes(r["content"])) for r in tables.feed_archives(spark, root).collect()]
    want_lines, _ = brute_force_members(rows)
    want = sorted((p.rsplit("/", 1)[-1].split(".")[1], p.rsplit("/", 1)[-1].split(".")[0], n, t)
                  for p, n, t in want_lines)
    got = sorted(tuple(r) for r in streams.land_new_archives(spark, root).collect())
    assert got == want and got


def test_archive_with_a_damaged_member_is_reported(spark):
    """Made-up archives: the compressed bytes of one are overwritten on purpose."""
    import io
    import zipfile

    from sectorwatch.sources import archives

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.export.CSV", "line\n" * 1000)
    good = buffer.getvalue()
    damaged = good[:45] + b"\xff" * 20 + good[65:]
    fetched = spark.createDataFrame([("x/a.export.CSV.zip", bytearray(good)), ("y/a.export.CSV.zip", bytearray(damaged))], "path string, content binary")
    assert [tuple(r) for r in archives.inspect(fetched).collect()] == [("y/a.export.CSV.zip", "unreadable")]
    assert archives.unpack(fetched).where("problem IS NULL").count() == 1000


def test_no_archive_aborts_the_job(spark):
    """A made-up archive with each of its bytes damaged in turn, and one without content."""
    import io
    import zipfile

    from sectorwatch.sources import archives

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.export.CSV", "line\n" * 9)
    good = buffer.getvalue()
    damaged = [good[:n] + bytes([good[n] ^ mask]) + good[n + 1:] for n in range(len(good)) for mask in (0xFF, 1)]
    rows = [(f"{n}/a.export.CSV.zip", bytearray(content)) for n, content in enumerate(damaged)] + [("none/a.export.CSV.zip", None), ("whole/a.export.CSV.zip", bytearray(good))]
    fetched = spark.createDataFrame(rows, "path string, content binary")
    reported = {r["path"]: r["reason"] for r in archives.inspect(fetched).collect()}
    lines = {r["path"] for r in archives.unpack(fetched).where("problem IS NULL").collect()}
    assert reported["none/a.export.CSV.zip"] == "unreadable" and "whole/a.export.CSV.zip" in lines
    assert lines.isdisjoint(reported) and lines | set(reported) == {path for path, _ in rows}


def test_number_followed_by_a_carriage_return_is_no_number(spark):
    from sectorwatch.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, month_start

    row = spark.createDataFrame([("50\r", "202001\r"), ("50\n", "202001\n")], "n string, m string").select(
        F.col("n").rlike(DECIMAL_PATTERN), F.col("n").rlike(INTEGER_PATTERN), month_start("m"))
    assert [tuple(r) for r in row.collect()] == [(False, False, None)] * 2


def test_slope_keeps_pairs_whose_only_month_has_no_mean(spark):
    from sectorwatch.operators.trends import trend_slope

    rows = [("CA", "BUS", "202001", "1", None), ("NY", "BUS", "202001", "2", 10.0), ("NY", "BUS", "202002", "3", 14.0)]
    joined = spark.createDataFrame(rows, "state string, Actor1Type1Code string, MonthYear string, GLOBALEVENTID string, GoldsteinScale_norm double")
    assert sorted(tuple(r) for r in trend_slope(joined).collect()) == [("CA", "BUS", 0, None), ("NY", "BUS", 2, 4.0)]


def test_series_take_ranges_open_on_either_side(spark, data_dir):
    from sectorwatch.operators import trends
    from sectorwatch.sources import tables

    served = tables.served_trends(spark, str(data_dir / "sf0.001"))
    for start, end in ((None, None), ("2018-06-01", None), (None, "2018-06-01"), ("2017-01-01", "2018-06-01")):
        for frame, sql in ((trends.share_series, trends.share_series_sql), (trends.average_series, trends.average_series_sql)):
            assert sorted(map(str, frame(served, "CA", "BUS", start, end).collect())) == sorted(map(str, sql(spark, served, "CA", "BUS", start, end).collect()))
