"""Forecast each internal /24's hourly volume from its daily and weekly seasonality.

The model is fitted on the log scale. A *season* is an hour of the day, on either weekdays or
weekends. A subnet's forecast for a season uses its own level times the network-wide seasonal factor
as a prior, and converges to its own mean for that season as more hours are observed. Hours in which
a subnet has no traffic count as 0 through the hour count, without needing rows of their own.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    expm1,
    inline,
    isnotnull,
    struct,
    weekday,
    when,
    zeroifnull,
)

from wiretally.analytics.subnets import compute_internal_subnet_loads
from wiretally.functions import clock
from wiretally.functions.columns import log_scale
from wiretally.storage.scratch import ScratchTable

log = logging.getLogger(__name__)

# Prior weights, in observed hours: for the network's seasonal factor, and for a subnet's forecast.
_FLAT_PRIOR_HOURS = 1
_NETWORK_PRIOR_HOURS = 24


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts for held-out hours, and their mean squared error on the log scale."""

    forecasts: DataFrame = field(repr=False)
    error: float | None
    # The error of a baseline that always predicts the subnet's mean.
    constant_error: float | None


def backtest(flows: DataFrame, test_days: int = 3) -> BacktestResult:
    """Train on the hours before the last `test_days` and evaluate on the observed hours in them."""
    loads = compute_internal_subnet_loads(flows, clock.MINUTES_PER_HOUR).withColumn(
        "season", _seasonal_index(col("period"))
    )
    (last_day,) = loads.agg(
        clock.floor_to(F.max("period"), clock.MINUTES_PER_DAY)
    ).first()
    is_test = col("period") >= (last_day or 0) - (test_days - 1) * clock.MINUTES_PER_DAY
    test_hours = loads.filter(is_test).select("period", "season").distinct()
    predictions = _predict(loads.filter(~is_test), test_hours)
    actual = log_scale("volume")
    scored = ScratchTable(
        predictions.join(loads.drop("season"), ["cidr", "period"], "left"),
        error=avg((col("forecast") - actual) ** 2),
        constant_error=avg((col("level") - actual) ** 2),
    )
    forecasts = scored.rows.select(
        "cidr",
        clock.minute_to_timestamp(col("period")).alias("hour_start"),
        zeroifnull("volume").alias("actual_volume"),
        expm1("forecast").alias("forecast_volume"),
    )
    result = BacktestResult(forecasts, **scored.metrics)
    log.info("%s", result)
    return result


def _seasonal_index(minute: Column) -> Column:
    is_weekend = weekday(clock.minute_to_date(minute)) >= 5
    return clock.hour_of_day(minute) + when(is_weekend, 24).otherwise(0)


def _predict(training: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the `level` and `forecast` of every subnet in `training` for each of `hours`."""
    # Use decimals for deterministic sums; floating-point sums depend on row order.
    load = (
        when(isnotnull("cidr"), log_scale("volume")).otherwise(0).cast("decimal(8, 6)")
    )
    load_sum = F.sum(load).cast("double")
    season_stats = ScratchTable(
        training.groupBy("season").agg(
            count_distinct("period").alias("seen"), F.sum(load).alias("load")
        ),
        hours=F.sum("seen"),
        load=F.sum("load").cast("double"),
    )
    total_hours = season_stats.metrics["hours"] or 1
    mean_load = (season_stats.metrics["load"] or 1) / total_hours

    n_hours = zeroifnull("seen")
    factor = (zeroifnull("load") / mean_load + _FLAT_PRIOR_HOURS) / (
        n_hours + _FLAT_PRIOR_HOURS
    )
    calendar = hours.join(season_stats.rows, "season", "left").agg(
        collect_list(
            struct("period", "season", n_hours.alias("seen"), factor.alias("rhythm"))
        )
    )
    internal_loads = training.filter(isnotnull("cidr"))
    subnet_season_loads = internal_loads.groupBy("cidr", "season").agg(
        load_sum.alias("own")
    )
    prior = _NETWORK_PRIOR_HOURS * col("level") * col("rhythm")
    return (
        internal_loads.groupBy("cidr")
        .agg((load_sum / total_hours).alias("level"))
        .withColumn("calendar", calendar.scalar())
        .select("cidr", "level", inline("calendar"))
        .join(subnet_season_loads, ["cidr", "season"], "left")
        .withColumn(
            "forecast", (zeroifnull("own") + prior) / (n_hours + _NETWORK_PRIOR_HOURS)
        )
        .select("cidr", "period", "level", "forecast")
    )
