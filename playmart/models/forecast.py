"""Forecasts of next week's daily plays per artist."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    get,
    greatest,
    lit,
    pmod,
    when,
)

from playmart.functions.conditions import present
from playmart.functions.times import DAY_MS, floor_div, midnight_ms
from playmart.models.backtest import DEFAULT_CUTOFF
from playmart.operators.events import timed_plays
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
HISTORY_DAYS = 4 * DAYS_PER_WEEK
MIN_PLAYS = 28
HALF_LIFE_DAYS = 21


def _sum_plays_where(condition: Column) -> Column:
    return F.sum(when(condition, col("plays")).otherwise(0))


def _build_artist_histories(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Aggregate four weeks of history and the forecast week's actuals per regularly played artist."""
    cutoff_ms = midnight_ms(cutoff)
    in_window = col("ts").between(
        cutoff_ms - HISTORY_DAYS * DAY_MS, cutoff_ms + DAYS_PER_WEEK * DAY_MS - 1
    )
    daily_plays = (
        timed_plays(log)
        .filter(present("artist") & in_window)
        .groupBy("artist", floor_div(col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(count("*").alias("plays"))
    )
    day, plays = col("day"), col("plays")
    before_cutoff = day < 0
    total_weight = sum(
        0.5 ** (age / HALF_LIFE_DAYS) for age in range(1, HISTORY_DAYS + 1)
    )
    weight = F.pow(0.5, -day / HALF_LIFE_DAYS) / total_weight
    weekday_totals = [
        _sum_plays_where(before_cutoff & (pmod(day, DAYS_PER_WEEK) == n))
        for n in range(DAYS_PER_WEEK)
    ]
    histories = daily_plays.groupBy("artist").agg(
        _sum_plays_where(before_cutoff).alias("total"),
        F.sum(when(before_cutoff, F.pow(plays, 2))).alias("squares"),
        F.sum(when(before_cutoff, plays * weight)).alias("rate"),
        array(*weekday_totals).alias("weekdays"),
        array(
            *(_sum_plays_where(day == n) for n in range(-DAYS_PER_WEEK, DAYS_PER_WEEK))
        ).alias("fortnight"),
    )
    return materialize(histories.filter(col("total") >= MIN_PLAYS), "histories")


def forecast_plays(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return seven daily forecasts per regularly played artist, with actual and prior-week plays.

    Each artist's recent daily rate is scaled by the day-of-week seasonality across artists. Plays
    are bursty, so a typical day falls below the mean. Because the median minimises absolute error,
    the forecast is the approximate median of a gamma distribution with the artist's variance.
    """
    histories = _build_artist_histories(log, cutoff)
    weekday_shares = (
        avg(col("weekdays")[n] / col("total")) for n in range(DAYS_PER_WEEK)
    )
    seasonality = histories.agg(array(*weekday_shares)).scalar()
    day = col("day")
    dispersion = col("squares") / col("total") - col("total") / HISTORY_DAYS
    median = col("rate") * DAYS_PER_WEEK * get(seasonality, day) - dispersion / 3
    return histories.withColumn("day", explode(lit(list(range(DAYS_PER_WEEK))))).select(
        "artist",
        date_add(lit(cutoff), day).alias("play_date"),
        get("fortnight", day + DAYS_PER_WEEK).alias("actual"),
        get("fortnight", day).alias("week_before"),
        greatest(median, lit(0.0)).alias("forecast"),
    )


def absolute_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the total absolute error of ``forecast`` and of the ``week_before`` baseline."""
    prediction_cols = ("forecast", "week_before")
    errors = (
        F.sum(F.abs(col(name) - col("actual"))).alias(name) for name in prediction_cols
    )
    return forecasts.agg(*errors).fillna(0).first().asDict()


def artist_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast next week's daily plays for every regularly played artist."""
    forecasts = forecast_plays(read_log(spark, data_dir), cutoff)
    logger.info("Absolute errors: %s", absolute_errors(forecasts))
    return forecasts
