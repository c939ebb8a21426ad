"""Daily spend per client, forecast four weeks ahead and proven on the last four weeks of data.

Spend follows the week, so each forecast is a week's profile, repeated. How a client's profile is
best drawn from its past differs: a steady client is served by the middle of many weeks, one that
has just changed its budget by the last ones. Every client gets the way that came closest on the
eight weeks before the forecast starts, each four weeks being forecast from what was known then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from crosschannel.plans import reports

#: Days forecast, and weeks of history that the profiles and their trials read.
AHEAD, WEEKS = 28, 24
#: Weeks that a profile is the median of, or whose influence halves in a weighted mean.
MEDIANS, HALF_LIVES = (1, 2, 3, 4, 6, 8, 12), (1.5, 4.0)


def week_profiles(weeks: np.ndarray) -> np.ndarray:
    """Candidate profiles (candidate, client, weekday) from spend by client, week and weekday."""
    middle = [np.median(weeks[:, -n:], axis=1) for n in MEDIANS]
    ages = np.arange(weeks.shape[1])[::-1]
    means = [np.average(weeks, axis=1, weights=0.5 ** (ages / life)) for life in HALF_LIVES]
    return np.stack([*middle, *means])


def chosen_profiles(weeks: np.ndarray) -> np.ndarray:
    """Each client's profile (client, weekday), of the candidate that was closest in two trials."""
    tested, errors = AHEAD // 7, 0.0
    for back in (tested, 2 * tested):
        then, actual = weeks[:, :-back], weeks[:, weeks.shape[1] - back:][:, :tested]
        errors = errors + np.abs(week_profiles(then)[:, :, None] - actual[None]).sum(axis=(2, 3))
    return week_profiles(weeks)[np.argmin(errors, axis=0), np.arange(len(weeks))]


@F.pandas_udf(ArrayType(DoubleType()))
def _next_week(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for days in batches:
        weeks = np.stack(days.to_list()).reshape(len(days), WEEKS, 7) if len(days) else np.zeros((0, WEEKS, 7))
        yield pd.Series(list(chosen_profiles(weeks))) if len(days) else pd.Series([], dtype=object)


def _spend_by_day(first: int, last: int) -> Column:
    """Spend on each of the days numbered from ``first`` up to ``last``; 0 where there is none."""
    by_day = F.map_from_entries(F.collect_list(F.when(
        F.col("day").between(first, last) & F.col("spend").isNotNull(), F.struct("day", "spend"))))
    return F.transform(F.sequence(F.lit(first), F.lit(last)),
                       lambda day: F.coalesce(F.try_element_at(by_day, day), F.lit(0.0)))


def client_spend_forecast(daily: DataFrame) -> DataFrame:
    """Forecast and actual spend per client for the last 28 days of ``client_daily_totals`` rows.

    Forecasts use only rows dated before those days; clients without such rows have none. Days
    without a row, or with NULL spend, count as 0. A client is one row of days in the aggregation,
    which holds at most WEEKS weeks and the days ahead.
    """
    cutoff = daily.agg(F.date_sub(F.max("date"), AHEAD)).scalar()
    numbered = daily.select("client_id", "spend", F.date_diff("date", cutoff).alias("day"), cutoff.alias("cutoff"))
    clients = (numbered.groupBy("client_id", "cutoff")
               .agg(F.min("day").alias("first_day"), _spend_by_day(1 - 7 * WEEKS, 0).alias("past"),
                    _spend_by_day(1, AHEAD).alias("ahead"))
               .where("first_day <= 0")
               .withColumn("profile", _next_week("past")))
    return clients.select("client_id", "cutoff", "profile", F.posexplode("ahead").alias("place", "actual")).select(
        "client_id", F.date_add("cutoff", F.col("place") + 1).alias("date"), "actual",
        F.get("profile", F.col("place") % 7).alias("forecast"))


def run_client_spend_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The forecast over every client's combined table."""
    return client_spend_forecast(reports.run_client_daily_totals(spark, raw_dir))
