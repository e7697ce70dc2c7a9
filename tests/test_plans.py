"""Plan shapes: pushdown to the scan, pruned months, and Python only where it must run."""

import contextlib
import io

from sectorwatch.plans import lakes, summaries
from sectorwatch.sources import tables


def backfill_plan(spark, root):
    return summaries.backfill(tables.events(spark, root), tables.mentions(spark, root))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_qualification_filters_reach_the_scan(spark, data_dir):
    plan = plan_of(summaries.qualified_events(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(Actor1Geo_CountryCode), IsNotNull(Actor1Code)" in plan
    assert "EqualTo(Actor1Geo_CountryCode,US)" in plan and "Not(EqualTo(Actor1Code,null))" in plan


def test_summary_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(backfill_plan(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<GLOBALEVENTID:string,Confidence:int>" in plan
    assert "SOURCEURL" not in plan and "Extras" not in plan


def test_batch_summary_stays_in_the_jvm(spark, data_dir):
    plan = plan_of(backfill_plan(spark, str(data_dir / "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_month_job_reads_only_month_folders(spark, data_dir):
    df = lakes.qualified_events_month(spark, str(data_dir / "sf0.001"))
    plan = plan_of(df)
    assert "event_year=2019/event_month=07]" in plan
    assert "PartitionFilters: [isnotnull(event_year" in plan


def test_backfill_shuffles_three_times_without_broadcast(spark, data_dir):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = plan_of(backfill_plan(spark, str(data_dir / "sf0.001")))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    tree = [line for line in plan.splitlines() if line.lstrip(" :+-").split(" (")[0] in
            ("Exchange", "SortMergeJoin Inner", "BroadcastHashJoin Inner")]
    assert sum(1 for line in tree if "Exchange" in line) == 3
    assert any("SortMergeJoin" in line for line in tree)
    assert "partial_avg(Confidence" in plan or "partial_avg" in plan


def test_month_without_folders_is_empty(spark, data_dir):
    assert lakes.qualified_events_month(spark, str(data_dir / "sf0.001"), "1990-01").count() == 0
    assert lakes.filter_mentions_month(spark, str(data_dir / "sf0.001"), "1990-01").count() == 0


def test_batch_jobs_run_no_python_on_executors(spark, data_dir):
    import inspect

    from sectorwatch.plans import checks, served

    root = str(data_dir / "sf0.001")
    writers = {"backfill_summary"}  # stages and publishes: its returned plan is a plain read
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "FlatMapGroupsInPandasWithState", "PythonMapInArrow")
    for module in (summaries, checks, served):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ != module.__name__ or params[:2] != ["spark", "root"] or name in writers:
                continue
            plan = plan_of(fn(spark, root))
            assert not any(node in plan for node in python_nodes), name


def test_gap_reads_mentions_once_and_span_multiplies_no_rows(spark, data_dir):
    from sectorwatch.plans import checks

    root = str(data_dir / "sf0.001")
    gap = plan_of(summaries.backfill_monthly_gap(spark, root))
    assert gap.count("ReadSchema: ") == 2 and gap.count("news_mentions.parquet]") == 1
    assert "Expand" not in gap and "Expand" not in plan_of(checks.event_mention_span(spark, root))
