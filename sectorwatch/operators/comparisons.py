"""What explains a sector's trend: where it is strong, which stories drive it, and when it departs from its past.

All of these count each qualified event once, however often it was delivered or mentioned, and leave out
events that nobody mentioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.functions.columns import int_or_null, month_prefix, month_start, normalize_score
from sectorwatch.operators.events import qualify_events

MONTHS_BEFORE = 12


def _mentioned(events: DataFrame, mentions: DataFrame, *extra_columns: str) -> DataFrame:
    qualified = qualify_events(events, extra_columns=extra_columns).withColumnsRenamed({"Actor1Type1Code": "actor1type1code"})
    # One row per event id keeps an event with very many mentions out of the join.
    counts = mentions.groupBy("GLOBALEVENTID").agg(F.count("*").alias("mentions"))
    return qualified.join(counts, "GLOBALEVENTID")


def sector_concentration(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each sector's share of its state's events beside its share nationwide, by year.

    Above 1, concentration tells that the sector is stronger in the state than in the whole country.
    """
    counts = (_mentioned(events, mentions).groupBy(int_or_null("Year").alias("year"), "state", "actor1type1code")
              .agg(F.count_distinct("GLOBALEVENTID").alias("events")))

    def total(*keys: str):
        return F.sum("events").over(Window.partitionBy("year", *keys))

    shares = counts.select("*", (F.col("events") / total("state")).alias("state_share"),
                           (total("actor1type1code") / total()).alias("national_share"))
    return shares.withColumn("concentration", F.col("state_share") / F.col("national_share"))


def lead_stories(events: DataFrame, mentions: DataFrame, most: int = 3) -> DataFrame:
    """The most mentioned events of each state, month and sector, with the impact and article of their latest delivery.

    Equally mentioned events rank by id; equally late deliveries by article, then by score, missing ones last.
    """
    keys = ("state", "monthyear", "actor1type1code", "GLOBALEVENTID", "mentions")
    delivered = _mentioned(events, mentions, "DATEADDED", "SOURCEURL").withColumn("monthyear", month_start("MonthYear"))
    story = F.struct(F.col("SOURCEURL").isNull().alias("no_url"), "SOURCEURL", F.col("GoldsteinScale").isNull().alias("no_score"), "GoldsteinScale")
    # The first step leaves one row per delivery time, so no event's deliveries need sorting in one task.
    latest = (delivered.groupBy(*keys, "DATEADDED").agg(F.min(story).alias("story"))
              .groupBy(*keys).agg(F.max_by("story", "DATEADDED").alias("story")))
    order = Window.partitionBy(*keys[:3]).orderBy(F.desc("mentions"), "GLOBALEVENTID")
    return (latest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(*keys[:3], "rank", "GLOBALEVENTID", "mentions", normalize_score("story.GoldsteinScale").alias("impact"), "story.SOURCEURL"))


def sector_surges(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """How far each month's events of a state's sector lie from those of the twelve months before, in deviations.

    Months without events count as 0. Months whose past the feed does not fully cover are left out.
    """
    keys = ("state", "actor1type1code")
    counts = (_mentioned(events, mentions).withColumn("monthyear", month_start("MonthYear")).where("monthyear IS NOT NULL")
              .groupBy(*keys, "monthyear").agg(F.count_distinct("GLOBALEVENTID").alias("events")))
    number = F.year("monthyear") * 12 + F.month("monthyear")
    past = Window.partitionBy(*keys).orderBy(number).rangeBetween(-MONTHS_BEFORE, -1)
    total, squares = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in (F.col("events"), F.col("events") * F.col("events")))
    scored = counts.withColumns({"total": total, "squares": squares}).select(
        *keys, "monthyear", "events", (F.col("total") / MONTHS_BEFORE).alias("past_mean"),
        (F.sqrt(MONTHS_BEFORE * F.col("squares") - F.col("total") * F.col("total")) / MONTHS_BEFORE).alias("past_deviation"))
    first = events.agg(F.min(month_start(month_prefix("DATEADDED")))).first()[0]
    return (scored.where(F.col("monthyear") >= F.add_months(F.lit(first).cast("date"), MONTHS_BEFORE))
            .withColumn("score", F.try_divide(F.col("events") - F.col("past_mean"), F.col("past_deviation"))))
