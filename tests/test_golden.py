"""Hand-worked summaries, shares and averages over the golden events and mentions."""

import pytest
from pyspark.sql import functions as F

from fixtures import events_df, mentions_df
from sectorwatch.operators import trends
from sectorwatch.plans import lakes, summaries

BACKFILL = {
    ("CA", "2020-07-01", "BUS"): (3, 175.0, 180.0),
    ("CA", "2020-07-01", "GOV"): (1, 75.0, 100.0),
    ("CA", "2020-08-01", "BUS"): (1, 60.0, 20.0),
    ("NY", "2020-07-01", "HLH"): (1, 0.0, None),
    ("TX", "2020-07-01", "EDU"): (1, None, 70.0),
}

MONTHLY_JULY = {
    ("CA", "BUS"): (2, 125.0, 115.0),
    ("CA", "GOV"): (1, 75.0, 100.0),
    ("NY", "HLH"): (1, 0.0, None),
    ("TX", "EDU"): (1, None, 70.0),
}


def approx(v):
    return None if v is None else pytest.approx(v)


def as_dict(rows, key, values):
    return {tuple(str(r[k]) for k in key): tuple(r[v] for v in values) for r in rows}


def test_backfill_matches_hand_worked_rows(spark):
    s = summaries.backfill(events_df(spark), mentions_df(spark)).collect()
    got = as_dict(s, ("state", "monthyear", "actor1type1code"),
                  ("event_counts", "goldsteinscale_norm_sum", "confidence_sum"))
    assert set(got) == set(BACKFILL)
    for k, (n, imp, conf) in BACKFILL.items():
        assert got[k][0] == n
        assert got[k][1] == approx(imp)
        assert got[k][2] == approx(conf)
    assert {r["year"] for r in s} == {2020}


def test_monthly_summary_uses_only_the_months_mentions(spark):
    s = summaries.monthly_summary(events_df(spark), mentions_df(spark), "2020-07").collect()
    got = as_dict(s, ("state", "actor1type1code"), ("event_counts", "goldsteinscale_norm_sum", "confidence_sum"))
    assert set(got) == set(MONTHLY_JULY)
    for k, (n, imp, conf) in MONTHLY_JULY.items():
        assert got[k][0] == n and got[k][1] == approx(imp) and got[k][2] == approx(conf)


def test_monthly_refresh_through_lakes(spark, scratch):
    ev, mt = events_df(spark), mentions_df(spark)
    out = lakes.refresh_month(spark, ev, mt, "2020-07", f"{scratch}/ev", f"{scratch}/mt", f"{scratch}/store")
    got = as_dict(out.collect(), ("state", "actor1type1code"),
                  ("event_counts", "goldsteinscale_norm_sum", "confidence_sum"))
    assert set(got) == set(MONTHLY_JULY)
    assert got[("CA", "BUS")] == (2, approx(125.0), approx(115.0))


def test_shares_and_averages(spark):
    served = summaries.backfill(events_df(spark), mentions_df(spark))
    shares = trends.share_series(served, "CA", "BUS").collect()
    assert [str(r["time"]) for r in shares] == ["2020-07-01", "2020-08-01"]
    assert shares[0]["impact"] == pytest.approx(70.0)
    assert shares[0]["confidence"] == pytest.approx(64.285714, abs=1e-6)
    assert shares[1]["impact"] == pytest.approx(100.0) and shares[1]["metric"] == "CA"
    ny = trends.sector_shares(served).where(F.col("state") == "NY").collect()
    assert ny[0]["impact"] is None and ny[0]["confidence"] is None
    avg = trends.average_series(served, "CA", "BUS").collect()
    assert avg[0]["impact"] == pytest.approx(58.333333, abs=1e-6)
    assert avg[0]["confidence"] == pytest.approx(60.0)
    tx = trends.average_series(served, "TX", "EDU").collect()
    assert tx[0]["impact"] is None and tx[0]["confidence"] == pytest.approx(70.0)


def test_duplicate_event_adds_to_sums_but_counts_once(spark):
    from fixtures import GOLDEN_EVENTS
    rows = GOLDEN_EVENTS + [GOLDEN_EVENTS[2]]
    s = summaries.backfill(events_df(spark, rows), mentions_df(spark)).collect()
    got = as_dict(s, ("state", "monthyear", "actor1type1code"),
                  ("event_counts", "goldsteinscale_norm_sum", "confidence_sum"))
    assert got[("CA", "2020-07-01", "GOV")] == (1, approx(150.0), approx(200.0))


def test_monthly_count_never_exceeds_backfill_count(spark, data_dir):
    root = str(data_dir / "sf0.001")
    back = summaries.backfill_summary(spark, root).where(F.col("monthyear") == "2019-07-01")
    month = summaries.monthly_summary(
        *(spark.read.parquet(f"{root}/{t}.parquet") for t in ("news_events", "news_mentions")), "2019-07")
    joined = month.alias("m").join(back.alias("b"), ["state", "actor1type1code"], "left")
    assert joined.where(F.col("b.event_counts").isNull()
                        | (F.col("m.event_counts") > F.col("b.event_counts"))).count() == 0


def test_shares_total_one_hundred(spark, data_dir):
    served = spark.read.parquet(str(data_dir / "sf0.001" / "served_trends.parquet"))
    shares = trends.sector_shares(served)
    totals = (shares.groupBy("state", "monthyear").agg(F.sum("impact").alias("t"), F.count("impact").alias("n"))
                    .where(F.col("n") > 0).collect())
    assert totals and all(abs(r["t"] - 100.0) < 1e-6 for r in totals
                          if r["t"] is not None and abs(r["t"]) < 1e12)


def test_share_series_sql_matches_dataframe_version(spark, data_dir):
    served = spark.read.parquet(str(data_dir / "odd" / "served_trends.parquet"))
    for state, sector in (("CA", "BUS"), ("TX", "GOV"), ("ca", "BUS")):
        def key(r):
            return (str(r["time"]), r["impact"] is None, r["impact"] or 0.0, r["confidence"] or 0.0)
        a = sorted(trends.share_series(served, state, sector).collect(), key=key)
        b = sorted(trends.share_series_sql(spark, served, state, sector).collect(), key=key)
        assert [r["time"] for r in a] == [r["time"] for r in b]
        for x, y in zip(a, b):
            assert x["metric"] == y["metric"]
            for c in ("impact", "confidence"):
                assert (x[c] is None and y[c] is None) or x[c] == pytest.approx(y[c])
    ranged = trends.share_series_sql(spark, served, "CA", "BUS", "2018-01-01", "2018-12-01").collect()
    assert ranged and all("2018-01-01" <= str(r["time"]) <= "2018-12-01" for r in ranged)


def test_average_series_sql_matches_dataframe_version(spark, data_dir):
    served = spark.read.parquet(str(data_dir / "odd" / "served_trends.parquet"))
    for state, sector, start, end in (("CA", "BUS", None, None), ("NY", "GOV", "2017-01-01", "2017-12-01")):
        def key(r):
            return (str(r["time"]), r["impact"] is None, r["impact"] or 0.0, r["confidence"] or 0.0)
        a = sorted(trends.average_series(served, state, sector, start, end).collect(), key=key)
        b = sorted(trends.average_series_sql(spark, served, state, sector, start, end).collect(), key=key)
        assert a and [tuple(r) for r in a] == [tuple(r) for r in b]
