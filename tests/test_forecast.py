"""Spend forecast accuracy on held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlake.plans.forecast import forecast_from
from adlake.plans.insights import current_insights
from adlake.plans.rollups import daily_account_spend
from adlake.sources.landed import read_table
from tests.conftest import data_dir


def test_forecast_beats_baselines_on_held_out_days(spark):
    daily = daily_account_spend(current_insights(read_table(spark, data_dir("sf0.1"), "insight_docs"))).cache()
    model_err, flat_err, zero_err = [], [], []
    for cutoff in [dt.date(2024, 2, 20), dt.date(2024, 3, 20), dt.date(2024, 4, 20), dt.date(2024, 5, 20), dt.date(2024, 6, 16)]:
        train = daily.where(F.col("day") <= F.lit(cutoff))
        fc = forecast_from(train, as_of=str(cutoff), horizon=14)
        assert fc.count() == train.select("account_id").distinct().count() * 14
        actual = daily.where((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(cutoff + dt.timedelta(14))))
        actual = actual.select("account_id", "day", F.col("spend").cast("double").alias("actual"))
        hist = train.where(F.col("day") > F.lit(cutoff - dt.timedelta(days=28)))
        flat = hist.groupBy("account_id").agg((F.sum(F.col("spend").cast("double")) / 28).alias("flat"))
        scored = fc.join(actual, ["account_id", "day"], "left").join(flat, "account_id", "left").fillna(0.0, ["actual", "flat"])
        e = scored.agg(
            F.avg(F.abs(F.col("spend_forecast") - F.col("actual"))),
            F.avg(F.abs(F.col("flat") - F.col("actual"))),
            F.avg(F.abs(F.col("actual"))),
        ).first()
        model_err.append(e[0])
        flat_err.append(e[1])
        zero_err.append(e[2])
    assert sum(model_err) < 0.6 * sum(zero_err)
    assert sum(model_err) <= 1.05 * sum(flat_err)
