"""Time series over Silver history: daily mentions, seven-day rolling mentions, first
appearances, Gold as of each day and score changes between two dates.

Every series first reduces Silver to one row per day and key with a grouped
aggregation; windows and explodes then run on that small daily table, whose size is
bounded by days times skills times levels, not by the number of mentions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.operators.scoring import demand_score, gold_skills_scoring

KEY = ["skill_name", "seniority_level"]


def trend_daily(silver: DataFrame) -> DataFrame:
    """Mentions per day, skill and level."""
    return silver.groupBy("execution_date", "skill_name", "seniority_level").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def rolling_7d(silver: DataFrame, start: dt.date, end: dt.date, width: int = 7) -> DataFrame:
    """Per skill and date E in [start, end] with mentions in [E - width + 1, E]: the
    window's mentions and that day's. Each daily count is spread over the ``width``
    dates whose window contains it, then summed per date."""
    daily = silver.groupBy("skill_name", "execution_date").agg(F.count(F.lit(1)).alias("_n"))
    spread = daily.select(
        "skill_name",
        "execution_date",
        "_n",
        F.explode(
            F.sequence(
                F.col("execution_date"), F.date_add(F.col("execution_date"), width - 1)
            )
        ).alias("as_of"),
    ).where(F.col("as_of").between(F.lit(start), F.lit(end)))
    return spread.groupBy("skill_name", "as_of").agg(
        F.sum("_n").cast("long").alias("mentions_7d"),
        F.coalesce(
            F.sum(F.when(F.col("execution_date") == F.col("as_of"), F.col("_n"))), F.lit(0)
        ).cast("long").alias("mentions_day"),
    )


def first_seen(silver: DataFrame) -> DataFrame:
    """Per skill: first execution date, its mentions, and total mentions."""
    daily = silver.groupBy("skill_name", "execution_date").agg(F.count(F.lit(1)).alias("_n"))
    return daily.groupBy("skill_name").agg(
        F.min("execution_date").alias("first_seen"),
        F.min_by("_n", "execution_date").cast("long").alias("first_day_mentions"),
        F.sum("_n").cast("long").alias("total_mentions"),
    )


def gold_as_of_each_day(silver: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Gold computed over rows with ``execution_date <= E`` for every E in
    [start, end]. Running totals per (skill, level) over the daily table give each
    key's state after each change; each state is valid until the key's next change, and
    is exploded over those dates only. Scores are then ranked within (E, level)."""
    daily = silver.groupBy("execution_date", *KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max("processed_timestamp").alias("_ts")
    )
    w = Window.partitionBy(*KEY).orderBy("execution_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(
        *KEY,
        "execution_date",
        F.sum("_n").over(running).alias("frequency"),
        F.max("_ts").over(running).alias("processed_timestamp"),
        F.lead("execution_date").over(w).alias("_next"),
    )
    first = F.greatest(F.col("execution_date"), F.lit(start))
    last = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end)), F.lit(end))
    spread = states.where(first <= last).select(
        *KEY, "frequency", "processed_timestamp", F.explode(F.sequence(first, last)).alias("as_of")
    )
    level_max = F.max("frequency").over(Window.partitionBy("as_of", "seniority_level"))
    return spread.select(
        "as_of",
        *KEY,
        F.col("frequency").cast("long").alias("frequency"),
        demand_score(F.col("frequency"), level_max).alias("demand_score_1_to_5"),
        "processed_timestamp",
    )


def score_change(silver: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Gold over rows up to each of two dates, joined per skill and level."""
    def gold_until(day: dt.date, suffix: str) -> DataFrame:
        g = gold_skills_scoring(silver.where(F.col("execution_date") <= F.lit(day)))
        return g.select(
            *KEY,
            F.col("frequency").alias(f"frequency_{suffix}"),
            F.col("demand_score_1_to_5").alias(f"score_{suffix}"),
        )

    joined = gold_until(before, "before").join(gold_until(after, "after"), KEY, "full")
    return joined.select(
        *KEY,
        "frequency_before",
        "frequency_after",
        "score_before",
        "score_after",
        (F.col("score_after") - F.col("score_before")).alias("score_change"),
    )


def weekly_momentum(silver: DataFrame, as_of: dt.date, width: int = 7) -> DataFrame:
    """Per skill: mentions in the ``width`` days ending on ``as_of`` and in the ``width``
    days before, their difference and ratio (NULL when the earlier window is empty), for
    skills mentioned in either window. One filtered aggregation; no window function."""
    first = as_of - dt.timedelta(days=2 * width - 1)
    split = as_of - dt.timedelta(days=width - 1)
    d = F.col("execution_date")
    recent = silver.where(d.between(F.lit(first), F.lit(as_of)))
    counts = recent.groupBy("skill_name").agg(
        F.count_if(d >= F.lit(split)).alias("mentions_this_week"),
        F.count_if(d < F.lit(split)).alias("mentions_last_week"),
    )
    return counts.select(
        "skill_name",
        "mentions_this_week",
        "mentions_last_week",
        (F.col("mentions_this_week") - F.col("mentions_last_week")).alias("change"),
        F.when(
            F.col("mentions_last_week") > 0,
            F.col("mentions_this_week").cast("double") / F.col("mentions_last_week"),
        ).alias("growth"),
    )


def forecast(silver: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Expected and actual mentions per skill for ``days`` dates from ``start`` on.

    A skill is expected to keep its daily mean, shaped by the weekdays: all skills together
    say how much busier than the mean each weekday is. Only rows before ``start`` inform it."""
    daily = silver.groupBy("skill_name", "execution_date").agg(F.count("*").alias("_n"))
    past = daily.where(F.col("execution_date") < F.lit(start))
    span = F.sequence("_first", F.date_sub(F.lit(start), 1))
    occurrences = F.size(F.filter(span, lambda day: F.dayofweek(day) == F.col("_weekday")))
    weekdays = (
        past.agg(F.min("execution_date").alias("_first"), F.sum("_n").alias("_total"))
        .where("_first is not null")
        .withColumn("_weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .join(past.groupBy(F.dayofweek("execution_date").alias("_weekday")).agg(F.sum("_n").alias("_sum")), "_weekday", "left")
        .select(
            "_weekday",
            # The share of all past mentions that one such day gets; the mean day's if none has passed.
            F.when(occurrences > 0, F.coalesce("_sum", F.lit(0)) / occurrences / F.col("_total"))
            .otherwise(1 / F.size(span))
            .alias("_share"),
        )
    )
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    return (
        past.groupBy("skill_name")
        .agg(F.sum("_n").alias("_mentions"))
        .withColumn("forecast_date", F.explode(dates))
        .withColumn("_weekday", F.dayofweek("forecast_date"))
        .join(weekdays, "_weekday")
        .join(daily.withColumnRenamed("execution_date", "forecast_date"), ["skill_name", "forecast_date"], "left")
        .select(
            "skill_name",
            "forecast_date",
            (F.col("_mentions") * F.col("_share")).alias("expected_mentions"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("actual_mentions"),
        )
    )
