"""Streaming jobs give the batch answer whatever the arrival order, across stops and restarts."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from sectorwatch.operators import mentions as mn
from sectorwatch.plans import summaries
from sectorwatch.schemas import EVENT_SCHEMA
from sectorwatch.sources import feed, tables
from sectorwatch.streaming import aggregates, landing, summary
from sectorwatch.streaming.common import run_until_caught_up, stream_table


def chunks(df, n, seed=7):
    return df.randomSplit([1.0] * n, seed)


def arrive(parts, folder):
    for p in parts:
        p.write.mode("append").parquet(folder)


def same(a, b, label):
    cols = a.columns
    assert_same_rows(rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols), label)


@pytest.fixture(scope="module")
def tables_root(data_dir):
    return str(data_dir / "sf0.001")


def test_event_confidence_survives_restart(spark, scratch, tables_root):
    mentions = tables.mentions(spark, tables_root)
    parts = chunks(mentions, 4)
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    arrive(parts[:2], src)
    run_until_caught_up(aggregates.start_event_confidence(stream_table(spark, src, 1), out, ck))
    arrive(parts[2:], src)
    run_until_caught_up(aggregates.start_event_confidence(stream_table(spark, src, 1), out, ck))
    run_until_caught_up(aggregates.start_event_confidence(stream_table(spark, src, 1), out, ck))
    view = aggregates.event_confidence_view(spark, out)
    batch = mentions.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("mentions"),
                                                  F.avg("Confidence").alias("avg_confidence"))
    same(view, batch, "event confidence")
    stored = [f.suffix for f in (scratch / "ck" / "state").rglob("*") if not f.name.startswith(".")]
    assert ".delta" not in stored and {".zip", ".changelog"} & set(stored)  # RocksDB's files


def test_sector_summary_any_order(spark, scratch, tables_root):
    events, mentions = tables.events(spark, tables_root), tables.mentions(spark, tables_root)
    ev_parts, mt_parts = chunks(events, 3), chunks(mentions, 3)
    ev_src, mt_src = str(scratch / "ev"), str(scratch / "mt")
    out, ck = str(scratch / "out"), str(scratch / "ck")

    def run():
        q = summary.start_sector_summary(stream_table(spark, ev_src, 1, EVENT_SCHEMA),
                                         stream_table(spark, mt_src, 1, mentions.schema), out, ck)
        run_until_caught_up(q)

    arrive(mt_parts[:2], mt_src)
    arrive(ev_parts[:1], ev_src)
    run()
    arrive(ev_parts[1:], ev_src)
    arrive(mt_parts[2:], mt_src)
    run()
    same(summary.sector_summary_view(spark, out), summaries.backfill(events, mentions), "stream summary")


def test_dedup_keeps_earliest_delivery(spark, scratch, tables_root):
    events = tables.events(spark, tables_root)
    parts = chunks(events, 3)
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    arrive(parts[2:], src)
    run_until_caught_up(aggregates.start_event_dedup(stream_table(spark, src, 1), out, ck))
    arrive(parts[:2], src)
    run_until_caught_up(aggregates.start_event_dedup(stream_table(spark, src, 1), out, ck))
    view = aggregates.event_dedup_view(spark, out)
    assert view.count() == events.select("GLOBALEVENTID").distinct().count()
    first = events.groupBy("GLOBALEVENTID").agg(F.min("DATEADDED").alias("m"))
    assert view.join(first, "GLOBALEVENTID").where(F.col("m") != F.col("DATEADDED")).count() == 0
    assert not (scratch / "ck" / "state").exists()
    snaps = str(scratch / "snaps")
    aggregates.compact_event_dedup(spark, out, snaps)
    same(aggregates.event_dedup_view(spark, out, snaps), view, "compacted deliveries")


def test_dedup_prefers_a_dated_delivery(spark, scratch):
    rows = [("1", None), ("1", "20200702000000"), ("1", "20200701000000"), ("2", None)]
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    deliveries = spark.createDataFrame(rows, "GLOBALEVENTID string, DATEADDED string").selectExpr(
        "*", *[f"CAST(NULL AS STRING) AS {c}" for c in aggregates.DEDUP_COLUMNS[1:]])
    arrive([deliveries.where("DATEADDED IS NULL"), deliveries.where("DATEADDED IS NOT NULL")], src)
    run_until_caught_up(aggregates.start_event_dedup(stream_table(spark, src, 1), out, ck))
    view = aggregates.event_dedup_view(spark, out)
    assert {r["GLOBALEVENTID"]: r["DATEADDED"] for r in view.collect()} == {"1": "20200701000000", "2": None}


def test_mention_counts_match_batch_windows(spark, scratch, tables_root):
    mentions = tables.mentions(spark, tables_root)
    parts = chunks(mentions, 3)
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    arrive(parts[1:], src)
    run_until_caught_up(aggregates.start_mention_counts(stream_table(spark, src, 1), out, ck))
    arrive(parts[:1], src)
    run_until_caught_up(aggregates.start_mention_counts(stream_table(spark, src, 1), out, ck))
    t = F.when(F.col("MentionTimeDate").rlike("^[0-9]{14}$"),
               F.to_timestamp(F.substring("MentionTimeDate", 1, 12), "yyyyMMddHHmm"))
    batch = (mentions.withColumn("t", t).where(F.col("t").isNotNull())
             .groupBy(F.window("t", "15 minutes").start.alias("window_start"), "MentionSourceName")
             .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("GLOBALEVENTID").alias("events")))
    same(aggregates.mention_counts_view(spark, out), batch, "mention counts")
    snaps = str(scratch / "snaps")
    aggregates.compact_mention_counts(spark, out, snaps)
    same(aggregates.mention_counts_view(spark, out, snaps), batch, "compacted mention counts")


def test_landing_lands_each_line_once(spark, scratch, tables_root):
    lines = tables.feed_lines(spark, tables_root)
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    src, root, ck = str(scratch / "src"), str(scratch / "lakes"), str(scratch / "ck")
    arrive([lines.where(F.col("file_name").isin(*names[:4]))], src)
    run_until_caught_up(landing.start_landing(stream_table(spark, src, 1), root, ck))
    arrive([lines.where(~F.col("file_name").isin(*names[:4]))], src)
    run_until_caught_up(landing.start_landing(stream_table(spark, src, 1), root, ck))
    run_until_caught_up(landing.start_landing(stream_table(spark, src, 1), root, ck))
    landed = landing.landed_lines(spark, root)
    valid = feed.classify_lines(lines).where(F.col("verdict") == "ok")
    assert landed.count() == valid.count()
    assert landed.select("file_name", "line_no").distinct().count() == valid.count()
    quarantined = spark.read.parquet(f"{root}/{landing.QUARANTINE_DIR}")
    assert quarantined.count() == lines.count() - valid.count()


def test_closed_months_ignore_later_arrivals(spark, scratch, tables_root):
    events, mentions = tables.events(spark, tables_root), tables.mentions(spark, tables_root)
    early_ev = events.where(F.substring("MonthYear", 1, 6) <= "202006")
    early_mt = mentions.where(F.substring("MentionTimeDate", 1, 6) <= "202006")
    late_ev = events.where(~(F.substring("MonthYear", 1, 6) <= "202006"))
    late_mt = mentions.where(~(F.substring("MentionTimeDate", 1, 6) <= "202006")
                             | F.col("MentionTimeDate").isNull())
    ev_src, mt_src = str(scratch / "ev"), str(scratch / "mt")
    out, ck = str(scratch / "out"), str(scratch / "ck")

    def run():
        q = summary.start_late_cutoff_summary(stream_table(spark, ev_src, None, EVENT_SCHEMA),
                                              stream_table(spark, mt_src, None, mentions.schema),
                                              out, ck, delay_days=45)
        run_until_caught_up(q)

    arrive([early_ev], ev_src)
    arrive([early_mt], mt_src)
    run()
    arrive([late_ev], ev_src)
    arrive([late_mt], mt_src)
    run()
    got = summary.late_cutoff_view(spark, out)
    # Months up to April 2020 closed after the first arrival: later mentions no longer count.
    early_closed = summaries.backfill(early_ev, early_mt).where(F.col("monthyear") <= "2020-04-01")
    same(got.where(F.col("monthyear") <= "2020-04-01"), early_closed, "closed early")
    # Later months were open at the second arrival and have every row of theirs.
    later = summaries.backfill(events, mentions).where(F.col("monthyear") > "2020-04-01")
    same(got.where(F.col("monthyear") > "2020-04-01"), later, "closed later")


def test_compacted_views_equal_full_reads(spark, scratch, tables_root):
    from sectorwatch.streaming.common import compact_changelog

    events, mentions = tables.events(spark, tables_root), tables.mentions(spark, tables_root)
    mt_parts = chunks(mentions, 3)
    src, out, ck, snaps = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck"), str(scratch / "snap")
    arrive(mt_parts[:2], src)
    run_until_caught_up(aggregates.start_event_confidence(stream_table(spark, src, 1), out, ck))
    first = compact_changelog(spark, out, ["GLOBALEVENTID"], snaps)
    assert compact_changelog(spark, out, ["GLOBALEVENTID"], snaps) == first
    arrive(mt_parts[2:], src)
    run_until_caught_up(aggregates.start_event_confidence(stream_table(spark, src, 1), out, ck))
    batch = mentions.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("mentions"),
                                                  F.avg("Confidence").alias("avg_confidence"))
    same(aggregates.event_confidence_view(spark, out, snaps), batch, "compacted confidence")
    assert compact_changelog(spark, out, ["GLOBALEVENTID"], snaps) > first
    same(aggregates.event_confidence_view(spark, out, snaps), batch, "compacted twice")

    ev_src, mt_src = str(scratch / "ev"), str(scratch / "mt2")
    out2, ck2, snaps2 = str(scratch / "out2"), str(scratch / "ck2"), str(scratch / "snap2")
    arrive([events], ev_src)
    arrive(mt_parts[:1], mt_src)

    def run():
        q = summary.start_sector_summary(stream_table(spark, ev_src, None, EVENT_SCHEMA),
                                         stream_table(spark, mt_src, None, mentions.schema), out2, ck2)
        run_until_caught_up(q)

    run()
    summary.compact_summary_log(spark, out2, snaps2)
    arrive(mt_parts[1:], mt_src)
    run()
    same(summary.sector_summary_view(spark, out2, snaps2), summaries.backfill(events, mentions),
         "compacted summary")


def test_archive_landing_takes_each_archive_once(spark, scratch):
    import io
    import zipfile

    from sectorwatch.sources import raw

    def put(name, member, text):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(member, text)
        (folder / name).write_bytes(buf.getvalue())

    # Made-up archives; the last one is deliberately truncated.
    folder = scratch / "archives"
    folder.mkdir()
    zone, report, ck = str(scratch / "zone"), str(scratch / "report"), str(scratch / "ck")
    put("20200701000000.export.CSV.zip", "20200701000000.export.CSV", "e1\ne2\n")
    put("20200701000000.mentions.CSV.zip", "20200701000000.mentions.CSV", "m1\n")

    def run():
        fetched = landing.archive_stream(spark, str(folder), max_files_per_trigger=1)
        run_until_caught_up(landing.start_archive_landing(fetched, zone, report, ck))

    run()
    put("20200701001500.export.CSV.zip", "20200701001500.export.CSV", "e3\n")
    (folder / "20200701003000.export.CSV.zip").write_bytes(b"PK\x03\x04truncated")
    run()
    run()
    stored = sorted(tuple(r) for r in raw.read_raw_zone(spark, zone).collect())
    assert stored == [("export", "20200701000000", 1, "e1"), ("export", "20200701000000", 2, "e2"),
                      ("export", "20200701001500", 1, "e3"), ("mentions", "20200701000000", 1, "m1")]
    bad = [(r["path"].rsplit("/", 1)[-1], r["reason"]) for r in spark.read.parquet(report).collect()]
    assert bad == [("20200701003000.export.CSV.zip", "unreadable")]


def test_a_month_counts_arrivals_until_it_closes(spark, scratch, tables_root):
    """One more July event arrives while July is open, another after it has closed."""
    events, mentions = tables.events(spark, tables_root), tables.mentions(spark, tables_root)
    event = events.where("Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null' AND Actor1Type1Code = 'BUS' AND length(Actor1Geo_ADM1Code) = 4").limit(1)
    mention = mentions.limit(1)
    ev_src, mt_src, out, ck = (str(scratch / n) for n in ("ev", "mt", "out", "ck"))

    def arrives(number: str, day: str):
        arrive([event.withColumns({"GLOBALEVENTID": F.lit(number), "MonthYear": F.lit("202007"), "Year": F.lit("2020")})], ev_src)
        arrive([mention.withColumns({"GLOBALEVENTID": F.lit(number), "MentionTimeDate": F.lit(day + "120000"), "Confidence": F.lit(50)})], mt_src)
        run_until_caught_up(summary.start_late_cutoff_summary(
            stream_table(spark, ev_src, None, EVENT_SCHEMA), stream_table(spark, mt_src, None, mentions.schema), out, ck, delay_days=10))
        return summary.late_cutoff_view(spark, out).first()["event_counts"]

    assert arrives("1", "20200725") == 1
    assert arrives("2", "20200811") == 2  # 25 July less 10 days: July is open
    assert arrives("3", "20200815") == 2  # 11 August less 10 days: July is closed


def test_an_impossible_date_closes_no_month(spark, scratch, tables_root):
    """A mention stamped 2919 and an event of that year arrive with the first rows; July stays open."""
    events, mentions = tables.events(spark, tables_root), tables.mentions(spark, tables_root)
    event = events.where("Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null' AND Actor1Type1Code = 'BUS' AND length(Actor1Geo_ADM1Code) = 4").limit(1)
    ev_src, mt_src, out, ck = (str(scratch / n) for n in ("ev", "mt", "out", "ck"))
    for number, stamp in (("1", "29190101120000"), ("2", "20200726120000"), ("3", "20200727120000")):
        arrive([event.withColumns({"GLOBALEVENTID": F.lit(number), "MonthYear": F.lit("202007"), "Year": F.lit("2020")})], ev_src)
        arrive([event.withColumns({"GLOBALEVENTID": F.lit("0" + number), "MonthYear": F.lit("291901"), "Year": F.lit("2919")})], ev_src)
        arrive([mentions.limit(1).withColumns({"GLOBALEVENTID": F.lit(number), "MentionTimeDate": F.lit(stamp), "Confidence": F.lit(50)})], mt_src)
        run_until_caught_up(summary.start_late_cutoff_summary(
            stream_table(spark, ev_src, None, EVENT_SCHEMA), stream_table(spark, mt_src, None, mentions.schema), out, ck, delay_days=10))
    assert summary.late_cutoff_view(spark, out).first()["event_counts"] == 3
    # A batch finds the closed months in the clock alone.
    days = [r["latest_day"].isoformat() for r in spark.read.parquet(f"{out}/{summary.CLOCK}").orderBy("batch_id").collect()]
    assert days == ["2020-07-01", "2020-07-26", "2020-07-27"]
