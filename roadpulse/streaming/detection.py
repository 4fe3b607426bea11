"""Streaming crash detection and driving-style scoring on the telemetry feed."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, LATE, DetectorSettings
from roadpulse.functions.motion import DRIVING_STYLES, behaviour_alert
from roadpulse.models.classifier import Classifier, probability_column
from roadpulse.operators.motion_features import FEATURES
from roadpulse.sources.logs import BatchLog, read_log
from roadpulse.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    TELEMETRY_SCHEMA,
    TEXT,
    TIME,
    double_fields,
    extended,
    make_schema,
)
from roadpulse.streaming.feed import Feed, run_streams
from roadpulse.streaming.routing import (
    filter_current_results,
    build_stateful_writer,
    out_of_order_log_path,
)
from roadpulse.streaming.trailing import StatefulSeriesProcessor

_READING_SCHEMA = make_schema(reading_id=LONG, vehicle_id=LONG, trip_id=LONG)
DETECTIONS_SCHEMA = extended(
    _READING_SCHEMA,
    ts=TIME,
    abnormal_run=LONG,
    impact_duration=INT,
    confidence=DOUBLE,
    crash_status=TEXT,
)
PREDICTIONS_SCHEMA = extended(
    _READING_SCHEMA,
    **double_fields("acc_mag_mean", "jerk_std"),
    predicted=TEXT,
    **double_fields(*map(probability_column, DRIVING_STYLES)),
    alert_level=TEXT,
)


def run_crash_detection(
    spark: SparkSession,
    telemetry: Feed,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    forget_after_s: int | None = None,
) -> DataFrame:
    """Append each reading's crash status to the ``detections`` table and return all statuses.

    Out-of-order readings are included as ``LATE`` unless they duplicate an already classified reading.
    """
    detections = BatchLog(spark, f"{output_dir}/detections", DETECTIONS_SCHEMA)
    readings = telemetry.read(spark, TELEMETRY_SCHEMA)
    detection_operator = StatefulSeriesProcessor(
        forget_after_s=forget_after_s
    ).verdicts(settings)
    run_streams(
        spark,
        [telemetry],
        build_stateful_writer(
            telemetry,
            readings,
            detection_operator,
            output_dir,
            "detections",
            detections.write,
        ),
    )
    classified = filter_current_results(detections, output_dir, "detections")
    out_of_order = read_log(
        spark, out_of_order_log_path(output_dir, "detections"), DETECTIONS_SCHEMA
    )
    return classified.unionByName(
        out_of_order.join(classified, "reading_id", "left_anti").fillna(
            LATE, "crash_status"
        )
    )


def run_behaviour_scoring(
    spark: SparkSession,
    telemetry: Feed,
    model_path: str,
    output_dir: str,
    forget_after_s: int | None = None,
) -> DataFrame:
    """Append each reading's driving style and alert level to the ``predictions`` table and return the table."""
    model = Classifier.load(spark, model_path)
    predictions = BatchLog(spark, f"{output_dir}/predictions", PREDICTIONS_SCHEMA)

    def score_windows(windows: DataFrame) -> DataFrame:
        features_to_drop = [
            name for name in FEATURES if name not in PREDICTIONS_SCHEMA.names
        ]
        scored = model.score(windows).drop(*features_to_drop, "confidence")
        return scored.withColumn("alert_level", behaviour_alert("predicted"))

    readings = telemetry.read(spark, TELEMETRY_SCHEMA)
    feature_operator = StatefulSeriesProcessor(
        forget_after_s=forget_after_s
    ).behaviour_inputs()
    writer = build_stateful_writer(
        telemetry,
        readings,
        feature_operator.then(score_windows),
        output_dir,
        "predictions",
        predictions.write,
    )
    run_streams(spark, [telemetry], writer)
    return predictions.read()
