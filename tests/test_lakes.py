"""Lake writers, month pruning, safe reruns and late events."""

import contextlib
import io

from pyspark.sql import functions as F

from fixtures import GOLDEN_EVENTS, events_df, mentions_df
from sectorwatch.plans import lakes as lake_jobs
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sinks import served as served_sink
from sectorwatch.sources import lakes


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def snapshot(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_event_lake_round_trip(spark, scratch):
    ev = events_df(spark)
    lake_sink.append_events(ev, str(scratch / "lake"))
    back = lakes.read_lake(spark, str(scratch / "lake"))
    assert back.count() == ev.count()
    assert dict(back.dtypes)["Month"] == "int"
    assert {r["Month"] for r in back.select("Month").collect()} == {7, 8}


def test_mention_lake_depth_parameter(spark, scratch):
    mt = mentions_df(spark)
    lake_sink.append_mentions(mt, str(scratch / "lake3"), depth=3)
    back = lakes.read_lake(spark, str(scratch / "lake3"))
    assert back.count() == mt.count() and "Hour" not in back.columns and "Day" in back.columns


def test_month_reads_prune_partitions(spark, scratch):
    lake_sink.land_event_batches(events_df(spark), str(scratch / "ev"))
    plan = plan_of(lakes.events_of_month(lakes.read_lake(spark, str(scratch / "ev")), "202007", True))
    assert "PartitionFilters: [isnotnull(event_year" in plan
    lake_sink.append_mentions(mentions_df(spark), str(scratch / "mt"))
    plan = plan_of(lakes.mentions_of_month(lakes.read_lake(spark, str(scratch / "mt")), "202007"))
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Month#" in plan


def test_rerun_of_a_month_changes_nothing(spark, scratch):
    ev, mt = events_df(spark), mentions_df(spark)
    paths = (f"{scratch}/ev", f"{scratch}/mt", f"{scratch}/store")
    first = snapshot(lake_jobs.refresh_month(spark, ev, mt, "2020-07", *paths))
    lake1 = snapshot(lakes.read_lake(spark, paths[0]))
    mlake1 = snapshot(lakes.read_lake(spark, paths[1]))
    second = snapshot(lake_jobs.refresh_month(spark, ev, mt, "2020-07", *paths))
    assert first == second
    assert lake1 == snapshot(lakes.read_lake(spark, paths[0]))
    assert mlake1 == snapshot(lakes.read_lake(spark, paths[1]))


def test_late_event_does_not_replace_old_day(spark, scratch):
    july = events_df(spark, [GOLDEN_EVENTS[0]])
    late = events_df(spark, [GOLDEN_EVENTS[1][:1] + ("20200701",) + GOLDEN_EVENTS[1][2:]]) \
        .withColumn("DATEADDED", F.lit("20200805000000"))
    lake = str(scratch / "ev")
    lake_sink.land_event_batches(july, lake, months=["202007"])
    lake_sink.land_event_batches(late, lake, months=["202008"])
    lake_sink.land_event_batches(late, lake, months=["202008"])
    back = lakes.read_lake(spark, lake)
    assert sorted(r["GLOBALEVENTID"] for r in back.collect()) == ["1", "2"]
    july_view = lakes.events_of_month(back, "202007", published_by=True)
    assert [r["GLOBALEVENTID"] for r in july_view.collect()] == ["1"]


def test_replace_month_handles_an_empty_month(spark, scratch):
    store = str(scratch / "store")
    s = served_sink.served_form(
        spark.createDataFrame([("CA", 2020, "2020-07-01", "BUS", 1, 1.0, 2.0),
                               ("CA", 2020, "2020-08-01", "BUS", 1, 3.0, 4.0)],
                              "state string, year int, monthyear string, actor1type1code string, "
                              "event_counts int, goldsteinscale_norm_sum double, confidence_sum double")
        .withColumn("monthyear", F.to_date("monthyear")))
    served_sink.append_parquet(s, store)
    served_sink.replace_month(spark, s.limit(0), store, "2020-07-01")
    assert [str(r["monthyear"]) for r in served_sink.read_parquet(spark, store).collect()] == ["2020-08-01"]


def test_compaction_keeps_rows(spark, scratch):
    mt = mentions_df(spark)
    lake_sink.append_mentions(mt, str(scratch / "minute"))
    lake_sink.compact(lakes.read_lake(spark, str(scratch / "minute")), str(scratch / "daily"))
    daily = lakes.read_lake(spark, str(scratch / "daily"))
    assert daily.count() == mt.count() and "Minute" not in daily.columns
    days = list((scratch / "daily").glob("Year=*/Month=*/Day=*"))
    assert len(days) == 7
    assert all(len(list(d.glob("*.parquet"))) == 1 for d in days)


def test_lake_file_counts_cover_every_row(spark, scratch, data_dir):
    root = str(data_dir / "sf0.001")
    counts = lake_jobs.lake_file_counts(spark, root, None)
    total = spark.read.parquet(f"{root}/news_events.parquet").count()
    agg = counts.agg(F.sum("rows").alias("rows"), F.min("files").alias("min_files"),
                     F.max("files").alias("max_files"), F.min("bytes").alias("min_bytes")).first()
    assert agg["rows"] == total and agg["min_files"] >= 1 and agg["max_files"] <= 2 and agg["min_bytes"] > 0


def test_monthly_job_from_feed_files(spark, scratch):
    from fixtures import GOLDEN_MENTIONS, event_row, mention_row

    def tsv(row):
        return "\t".join("" if v is None else (f"{v:.1f}" if isinstance(v, float) else str(v)) for v in row)

    folder = scratch / "feed"
    folder.mkdir()
    july_events = [event_row(*r) for r in GOLDEN_EVENTS]
    (folder / "20200731000000.export.CSV").write_text(
        "\n".join(tsv(r) for r in july_events) + "\nshort\tline\n")
    (folder / "20200731000000.mentions.csv").write_text(
        "\n".join(tsv(mention_row(*m)) for m in GOLDEN_MENTIONS if m[1].startswith("202007")) + "\n")
    (folder / "20200815000000.mentions.CSV").write_text(
        "\n".join(tsv(mention_row(*m)) for m in GOLDEN_MENTIONS if m[1].startswith("202008")) + "\n")
    out = lake_jobs.refresh_month_from_files(spark, str(folder), "2020-07", f"{scratch}/ev", f"{scratch}/mt",
                                             f"{scratch}/store", f"{scratch}/quarantine")
    got = {(r["state"], r["actor1type1code"]): (r["event_counts"], r["goldsteinscale_norm_sum"], r["confidence_sum"])
           for r in out.collect()}
    assert got[("CA", "BUS")][0] == 2 and abs(got[("CA", "BUS")][1] - 125.0) < 1e-9
    assert abs(got[("CA", "BUS")][2] - 115.0) < 1e-9 and set(got) == {("CA", "BUS"), ("CA", "GOV"),
                                                                     ("NY", "HLH"), ("TX", "EDU")}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_corrected_month_leaves_exactly_the_new_rows(spark, scratch):
    """A month run again without one event day and one mention minute; another batch shares a day with it."""
    ev, mt = events_df(spark), mentions_df(spark)
    late = events_df(spark, [GOLDEN_EVENTS[1]]).withColumns(
        {"GLOBALEVENTID": F.lit("late"), "DATEADDED": F.lit("20200805000000")})
    event_lake, mention_lake, store = (str(scratch / n) for n in ("event lake", "mention lake", "store"))
    lake_sink.land_event_batches(late, event_lake, months=["202008"])
    lake_sink.land_mention_months(mt, mention_lake, months=["202008"])
    lake_jobs.refresh_month(spark, ev, mt, "2020-07", event_lake, mention_lake, store)

    fewer_ev, fewer_mt = ev.where("SQLDATE <> '20200715'"), mt.where("MentionTimeDate <> '20200715083000'")
    for _ in range(2):
        again = lake_jobs.refresh_month(spark, fewer_ev, fewer_mt, "2020-07", event_lake, mention_lake, store)
        landed = lakes.read_lake(spark, event_lake)
        july = fewer_ev.where("DATEADDED LIKE '202007%'")
        assert snapshot(landed.where("batch_month = 202007").select("GLOBALEVENTID")) == snapshot(july.select("GLOBALEVENTID"))
        assert snapshot(landed.where("batch_month = 202008").select("GLOBALEVENTID")) == [("late",)]
        stamps = ("GLOBALEVENTID", "MentionTimeDate")
        assert snapshot(lakes.read_lake(spark, mention_lake).select(*stamps)) == snapshot(fewer_mt.select(*stamps))
        # Of the Californian business events of July, only the first is still there and mentioned in July.
        assert [r["event_counts"] for r in again.where("actor1type1code = 'BUS'").collect()] == [1]


def test_readers_see_every_mention_once_during_compaction(spark, scratch):
    mt = mentions_df(spark)
    minute, daily = str(scratch / "minute"), str(scratch / "daily")
    expected = snapshot(mt.select("GLOBALEVENTID", "MentionTimeDate"))

    def seen(df):
        return snapshot(df.select("GLOBALEVENTID", "MentionTimeDate"))

    lake_sink.append_mentions(mt, minute)
    lake_sink.show_mentions(spark, "compaction_case", minute)
    begun = spark.table("compaction_case")
    assert seen(begun) == expected
    lake_sink.compact(lakes.read_lake(spark, minute), daily)
    assert seen(spark.table("compaction_case")) == expected
    assert "Minute=" in spark.table("compaction_case").inputFiles()[0]
    lake_sink.show_mentions(spark, "compaction_case", daily)
    assert seen(spark.table("compaction_case")) == expected and seen(begun) == expected
    assert "Minute=" not in spark.table("compaction_case").inputFiles()[0]
