"""Classify a flow's application from its port, destination and volumes.

The model is a decision list (Yarowsky, 1994). Each pattern seen in training becomes a rule that
predicts its most frequent application, and a flow gets the label of the highest-confidence matching
rule. Training is a single aggregation regardless of the number of applications, and the saved model
is a human-readable table.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from wiretally.functions import clock, windows
from wiretally.functions.columns import (
    max_by_with_tiebreak,
    log_scale,
    sum_if,
    sum_columns,
)
from wiretally.operators.captures import filter_captures
from wiretally.operators.flows import valid_flows
from wiretally.schemas import FLOW_KEY
from wiretally.storage.filesystem import escape_glob
from wiretally.storage.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

# The label of flows that the sensor didn't recognise.
UNCLASSIFIED = "UNCLASSIFIED"

_RULE_TEMPLATES = (
    ("dport", "dst"),
    ("dport", "size", "balance"),
    ("dport",),
    ("size", "balance"),
    (),
)
_MODEL_SCHEMA = "rule string, label string, support bigint, confidence double"


@dataclass(frozen=True)
class Evaluation:
    """Predictions for held-out flow keys, and their accuracy on the keys the sensor labelled."""

    predictions: DataFrame = field(repr=False)
    labelled_keys: int
    accuracy: float | None


def train(flows: DataFrame, model_path: str) -> None:
    """Learn rules from the labelled `flows` and write them to `model_path`.

    A rule that could override a port-only rule is kept only if the Wilson lower bound of its
    precision exceeds 0.5.
    """
    refines_port = col("rule").like("dport=% %")
    rules_df = (
        flows.filter(col("application") != UNCLASSIFIED)
        .groupBy("application", "dst", "dport", *_shape_features())
        .count()
        .withColumn("rule", _matching_rules())
        .groupBy("rule", "application")
        .agg(*sum_columns("count"))
        .groupBy("rule")
        .agg(
            max_by_with_tiebreak("application", "count").alias("label"),
            F.sum("count").alias("support"),
            _wilson_lower_bound(F.max("count"), F.sum("count")).alias("confidence"),
        )
    )
    rules_df.filter(~refines_port | (col("confidence") > 0.5)).write.parquet(model_path)


def load(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the rules saved by `train`."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(escape_glob(model_path))


def predict(flows: DataFrame, model: DataFrame) -> DataFrame:
    """Predict one label per flow key. Rules without a port apply only to unseen ports."""
    rule_priority = struct(col("rule").startswith("dport="), "confidence", "label")
    return (
        flows.groupBy(*FLOW_KEY, *_shape_features())
        .count()
        .withColumn("rule", _matching_rules())
        .join(model, "rule", "left")
        .groupBy(*FLOW_KEY)
        .agg(
            sum_if(col("rule") == "", "count").alias("flows"),
            F.max(when(isnotnull("label"), rule_priority))["label"].alias(
                "predicted_application"
            ),
        )
    )


def backtest(records: DataFrame, model_path: str, holdout_days: int = 3) -> Evaluation:
    """Train on all but the last `holdout_days`, and evaluate the saved model on those days."""
    is_holdout = (
        col("minute")
        >= _last_day_start(records) - (holdout_days - 1) * clock.MINUTES_PER_DAY
    )
    train(valid_flows(records, where=~is_holdout), model_path)
    is_labelled = col("application") != UNCLASSIFIED
    is_correct = col("application").eqNullSafe(col("predicted_application"))
    predictions = ScratchTable(
        predict(
            valid_flows(records, where=is_holdout),
            load(records.sparkSession, model_path),
        ),
        labelled_keys=count_if(is_labelled),
        accuracy=avg(when(is_labelled, is_correct.cast("int"))),
    )
    evaluation = Evaluation(predictions.rows, **predictions.metrics)
    log.info("%s", evaluation)
    return evaluation


def _last_day_start(records: DataFrame) -> int:
    """Return the first minute of the last day with a valid flow, without validating every row."""
    minute = col("minute")
    files_df = filter_captures(materialize(records.select("file_name").distinct()))
    day_start = clock.floor_to(
        windows.start_minute(col("window")), clock.MINUTES_PER_DAY
    )
    (days,) = files_df.agg(sort_array(collect_set(day_start), asc=False)).first()
    return next(
        (day for day in days if not valid_flows(records, minute >= day).isEmpty()), 0
    )


def _shape_features() -> list[Column]:
    """Return log-scale buckets of a flow's total volume and its response-to-request ratio."""
    size = floor(log_scale("total_volume"))
    balance = floor(log_scale("dst_to_src") - log_scale("src_to_dst"))
    return [size.alias("size"), balance.alias("balance")]


def _matching_rules() -> Column:
    """Explode a row into its matching rules, such as `dport=443 size=9 balance=2`.

    The empty rule matches every row.
    """
    rule_terms = (
        [concat(lit(f"{c}="), col(c).cast("string")) for c in cols]
        for cols in _RULE_TEMPLATES
    )
    return explode(array(*(concat_ws(" ", *terms) for terms in rule_terms)))


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score lower bound, so that rules with low support get low confidence."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
