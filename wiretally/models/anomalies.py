"""Score flows by how far they deviate from the baseline of their source and application.

Baselines consist of counts and sums, so a single aggregation computes them. Scoring is
leave-one-out: a flow is compared with the other flows of its source and application, so an outlier
cannot skew its own baseline. The fewer such flows there are, the more the baseline shrinks towards
the application-wide one.

Each score component is a negative log-likelihood in bits, near 0 for a typical flow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log2,
    struct,
)

from wiretally.functions import clock, windows
from wiretally.functions.columns import log_scale, alias_columns, sum_columns
from wiretally.schemas import FLOW_FIELDS
from wiretally.storage.scratch import materialize

# Prior strength: the flow count at which the source and application baselines have equal weight.
_PRIOR_FLOWS = 5
# Variance floor, so even a constant volume can vary by about a third without looking anomalous.
_MIN_VARIANCE = 0.1
# Log volumes are modelled with Student's t, whose heavy tails stop this component from dominating.
_DEGREES_OF_FREEDOM = 6
_BAND_HOURS = 4

_DIRECTIONS = ("src_to_dst", "dst_to_src")
_BAND_COLUMNS = [f"band_{band}" for band in range(24 // _BAND_HOURS)]
_BASELINE_KEY = ["src", "application", "dport"]


def score_flows(flows: DataFrame) -> DataFrame:
    """Return each flow with `volume_score`, `port_score`, `time_score` and their sum."""
    components = {
        "volume_score": sum(map(_volume_score, _DIRECTIONS)),
        "port_score": _port_score(),
        "time_score": _time_score(),
    }
    log_volumes = {
        f"log_{direction}": log_scale(direction) for direction in _DIRECTIONS
    }
    source_baseline_df, app_baseline_df = compute_baselines(flows)
    return (
        flows.withColumns({**log_volumes, "band": _time_band()})
        .join(source_baseline_df, _BASELINE_KEY)
        .join(app_baseline_df, "application")
        .select(
            windows.extract_token(col("file_name")).alias("file_token"),
            *FLOW_FIELDS,
            *(F.round(score, 3).alias(name) for name, score in components.items()),
        )
        .withColumn("anomaly_score", F.round(sum(map(col, components)), 3))
    )


def compute_baselines(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return statistics per source, application and port (`own`) and per application (`common`)."""
    aggregates = {"flows": count("*")}
    aggregates |= {
        name: count_if(_time_band() == band) for band, name in enumerate(_BAND_COLUMNS)
    }
    for direction in _DIRECTIONS:
        aggregates[f"{direction}_sum"] = F.sum(log_scale(direction))
        aggregates[f"{direction}_squares"] = F.sum(log_scale(direction) ** 2)
    port_stats_df = materialize(
        flows.groupBy(_BASELINE_KEY).agg(*alias_columns(aggregates))
    )

    def aggregate_by(keys: list[str], agg_expr: Column, name: str) -> DataFrame:
        return materialize(port_stats_df.groupBy(keys).agg(agg_expr.alias(name)))

    summed_stats = struct(*sum_columns(*aggregates))
    source_keys = ["src", "application"]
    port_keys = ["application", "dport"]
    source_baseline_df = (
        port_stats_df.select(*_BASELINE_KEY, col("flows").alias("own_on_port"))
        .join(aggregate_by(port_keys, F.sum("flows"), "common_on_port"), port_keys)
        .join(aggregate_by(source_keys, summed_stats, "own"), source_keys)
    )
    return materialize(source_baseline_df), aggregate_by(
        ["application"], summed_stats, "common"
    )


def _time_band() -> Column:
    return floor(clock.hour_of_day(col("minute")) / _BAND_HOURS).cast("int")


def _smoothed_mean(
    source_sum: Column, app_sum: Column, flow_value: Column, prior: Column
) -> Column:
    """Return the source's leave-one-out mean of a statistic, shrunk towards the application mean."""
    app_mean = (app_sum - flow_value + prior) / col("common.flows")
    return (source_sum - flow_value + _PRIOR_FLOWS * app_mean) / (
        col("own.flows") - 1 + _PRIOR_FLOWS
    )


def _volume_score(direction: str) -> Column:
    value = col(f"log_{direction}")
    mean, mean_square = (
        _smoothed_mean(
            col(f"own.{direction}_{stat}"), col(f"common.{direction}_{stat}"), x, x
        )
        for stat, x in (("sum", value), ("squares", value * value))
    )
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    squared_distance = (value - mean) ** 2 / variance
    return (
        (_DEGREES_OF_FREEDOM + 1) / 2 * log2(1 + squared_distance / _DEGREES_OF_FREEDOM)
    )


def _port_score() -> Column:
    probability = _smoothed_mean(
        col("own_on_port"), col("common_on_port"), lit(1), lit(1)
    )
    return greatest(log2(1 / probability), lit(0.0))


def _time_score() -> Column:
    """Score how rare the flow's time of day is relative to a uniform distribution."""
    source_count, app_count = (
        get(array(*(f"{baseline}.{band}" for band in _BAND_COLUMNS)), col("band"))
        for baseline in ("own", "common")
    )
    uniform = lit(1 / len(_BAND_COLUMNS))
    return greatest(
        log2(uniform / _smoothed_mean(source_count, app_count, lit(1), uniform)),
        lit(0.0),
    )
