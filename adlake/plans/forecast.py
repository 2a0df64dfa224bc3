"""Daily spend forecast per account.

For each account, all days up to ``as_of`` (days without rows count as 0) give an exponentially weighted level of daily spend: a day ``age`` days before ``as_of`` weighs
``0.5 ** (age / half_life)``. The forecast for each of the ``horizon`` following days is that level.
Held out over many cutoffs of the landed data, this beat plain 7- and 28-day means, a least-squares trend
and weekday-adjusted variants (the series show no weekly pattern and trends do not persist for two weeks).
Everything is built-in aggregation over the account-day table, distributed by account, with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.plans.insights import current_insights
from adlake.plans.rollups import daily_account_spend
from adlake.sources.landed import INSIGHT_DOCS, read_table


def forecast_from(
    daily: DataFrame, as_of: str | None = None, horizon: int = 14, half_life: float = 7.0
) -> DataFrame:
    """Forecast ``horizon`` days of spend per account from an (account_id, day, spend) table."""
    # The last day of history: a scalar subquery, or the given date.
    end = daily.agg(F.max("day")).scalar() if as_of is None else F.to_date(F.lit(as_of))
    start = daily.agg(F.min("day")).scalar()
    hist = daily.withColumns({"end": end, "start": start}).where(F.col("day") <= F.col("end"))
    fade = 0.5 ** (1 / half_life)
    weighted = F.col("spend").cast("double") * F.pow(F.lit(fade), F.datediff("end", "day"))
    # The weights of all days since the first one, with or without rows, add up to a geometric series.
    all_days = (1 - F.pow(F.lit(fade), F.datediff("end", "start") + 1)) / (1 - fade)
    level = hist.groupBy("account_id", "end", "start").agg(
        (F.coalesce(F.sum(weighted), F.lit(0.0)) / all_days).alias("level"),
        F.count_if(F.col("spend") > 0).cast("int").alias("history_days"),
    )
    return level.select(
        "account_id",
        F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", horizon))).alias("day"),
        F.col("level").alias("spend_forecast"),
        "history_days",
    )


def spend_forecast(spark: SparkSession, root: str, as_of: str | None = None, horizon: int = 14) -> DataFrame:
    """Forecast each account's daily spend for the ``horizon`` days after its history ends."""
    daily = daily_account_spend(current_insights(read_table(spark, root, INSIGHT_DOCS)))
    return forecast_from(daily, as_of=as_of, horizon=horizon)
