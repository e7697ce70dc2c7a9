"""Trend jobs over a few mentioned events, against rows worked out by hand."""

from datetime import date

import pytest

from sectorwatch.operators import trends

# state, sector, month, event, impact, mean confidence. Event 3 was delivered twice; February has no event.
ROWS = [
    ("CA", "BUS", "201911", "1", 50.0, 10.0),
    ("CA", "BUS", "201911", "2", 70.0, 30.0),
    ("CA", "BUS", "201912", "3", 30.0, 20.0),
    ("CA", "BUS", "201912", "3", 30.0, 20.0),
    ("CA", "BUS", "202001", "4", None, 50.0),
    ("CA", "BUS", "202003", "5", 90.0, None),
    ("CA", "GOV", "202001", "6", 20.0, 40.0),
    ("CA", "GOV", "202001", "7", 40.0, 60.0),
    ("CA", "AGR", "202001", "8", 10.0, 0.0),
    ("CA", "COP", "202001", "9", 80.0, 10.0),
    ("NY", "BUS", "202001", "10", 100.0, 50.0),
]
NOVEMBER, DECEMBER, JANUARY, MARCH = date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1), date(2020, 3, 1)


@pytest.fixture(scope="module")
def joined(spark):
    return spark.createDataFrame(ROWS, "state string, Actor1Type1Code string, MonthYear string, GLOBALEVENTID string,"
                                       " GoldsteinScale_norm double, avg_confidence double")


def california_business(df):
    rows = df.where("state = 'CA' AND actor1type1code = 'BUS'").drop("state", "actor1type1code").collect()
    return sorted(tuple(r) for r in rows)


def test_change_needs_the_month_before(joined):
    changes = trends.month_over_month(joined)
    assert california_business(changes) == [
        (NOVEMBER, 60.0, None, None), (DECEMBER, 60.0, 60.0, 0.0), (JANUARY, None, 60.0, None), (MARCH, 90.0, None, None)]
    assert changes.count() == 8


def test_rolling_mean_covers_calendar_months(joined):
    assert california_business(trends.rolling_three_months(joined)) == [
        (NOVEMBER, 2, 120.0, 60.0), (DECEMBER, 3, 180.0, 60.0), (JANUARY, 4, 180.0, 45.0), (MARCH, 2, 90.0, 45.0)]


def test_slope_over_months_with_a_mean(joined):
    assert california_business(trends.trend_slope(joined)) == [(3, pytest.approx(105 / 13))]


def test_top_sectors_break_ties_by_code(joined):
    top = trends.top_sectors(joined).where("monthyear = '2020-01-01'").select("state", "rank", "actor1type1code", "event_counts")
    assert sorted(map(tuple, top.collect())) == [("CA", 1, "GOV", 2), ("CA", 2, "AGR", 1), ("CA", 3, "BUS", 1), ("NY", 1, "BUS", 1)]


def test_national_totals_add_up_states(joined):
    business = trends.national_trend(joined).where("actor1type1code = 'BUS'").drop("actor1type1code").collect()
    assert sorted(map(tuple, business)) == [
        (NOVEMBER, 2, 120.0, 40.0, 60.0, 20.0), (DECEMBER, 1, 60.0, 40.0, 60.0, 40.0),
        (JANUARY, 2, 100.0, 100.0, 50.0, 50.0), (MARCH, 1, 90.0, None, 90.0, None)]
