"""Hold a corridor's signals green while a critical accident is active, and release them afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import holds
from roadpulse.operators.cleaning import first_per_key
from roadpulse.operators.corridors import (
    ACCIDENTS_PER_SALT,
    EMERGENCY,
    GREEN,
    NORMAL,
    RED,
    merge_hold_intervals,
)
from roadpulse.operators.skew import lookup_join, salt_hot_keys
from roadpulse.operators.triage import deduplicate_reports, is_critical
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.logs import BatchLog
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIME,
    TRAFFIC_SIGNALS_SCHEMA,
    extended,
    make_schema,
)
from roadpulse.sources.tables import load
from roadpulse.streaming.feed import Feed, run_streams, build_foreach_batch_writer
from roadpulse.workspace import materialize

SWITCHES_SCHEMA = make_schema(
    signal_id=LONG,
    switch_no=LONG,
    corridor_id=LONG,
    accident_id=LONG,
    switched_at=TIME,
    corridor_mode=TEXT,
    signal_state=TEXT,
    new_cycle_index=INT,
)
# The latest emergency per corridor. A corridor's n-th emergency starts with switch 2n - 1 and ends with switch 2n.
_EMERGENCIES_SCHEMA = make_schema(
    corridor_id=LONG, accident_id=LONG, started_at=TIME, ended_at=TIME, n_switches=LONG
)


def signal_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the signal state table maintained by the stream, including each signal's ``corridor_mode``."""
    return KeyedTable(
        spark,
        f"{output_dir}/signals",
        ["signal_id"],
        extended(TRAFFIC_SIGNALS_SCHEMA, corridor_mode=TEXT),
    )


def _update_emergencies(emergencies: DataFrame, reports: DataFrame) -> DataFrame:
    """Return active and new emergencies with switch counts before (``n_before``) and after (``n_switches``) the batch."""
    previous_state = emergencies.select(
        "corridor_id",
        F.col("ended_at").alias("held_until"),
        F.col("n_switches").alias("n_before"),
    )
    critical_reports = reports.where(is_critical() & F.col("corridor_id").isNotNull())
    deduplicated = materialize(
        deduplicate_reports(
            critical_reports, "corridor_id", "received_at", "released_at"
        )
    )
    released_at = F.col("released_at")
    is_active = F.col("n_switches") % 2 == 1
    # Only a hold that ends after all earlier ones can change the state, so this also filters out duplicate reports.
    new_holds = (
        lookup_join(deduplicated, [previous_state], ["corridor_id"], "accident_id")
        .where(
            (F.col("received_at") < released_at)
            & ~holds(released_at <= F.col("held_until"))
        )
        .select(
            "corridor_id",
            "accident_id",
            F.greatest("received_at", "held_until"),
            released_at,
        )
    )
    intervals = materialize(
        merge_hold_intervals(
            emergencies.where(is_active).drop("n_switches").union(new_holds)
        )
    )

    max_arrival_us = reports.agg(F.max(F.unix_micros("received_at"))).first()[0]
    is_released = holds(F.unix_micros("ended_at") < max_arrival_us)
    emergency_no = F.floor(F.col("n_before") / 2) + F.col("period_no")
    return (
        lookup_join(intervals, [previous_state], ["corridor_id"], "period_no")
        .fillna(0, "n_before")
        .withColumns(
            {
                "opening": 2 * emergency_no - 1,
                "n_switches": 2 * emergency_no - 1 + is_released.cast("long"),
            }
        )
    )


def _build_due_switches(emergencies: DataFrame, signals: DataFrame) -> DataFrame:
    """Return one row per due switch for each signal on its corridor."""
    is_activation = F.col("switch_no") == F.col("opening")
    due_switches = (
        emergencies.withColumn(
            "switch_no", F.explode(F.sequence("opening", "n_switches"))
        )
        .where("switch_no > n_before")
        .withColumns(
            {
                "switched_at": F.when(is_activation, F.col("started_at")).otherwise(
                    F.col("ended_at")
                ),
                "corridor_mode": F.when(is_activation, EMERGENCY).otherwise(NORMAL),
                "signal_state": F.when(is_activation, GREEN).otherwise(RED),
                "new_cycle_index": F.when(~is_activation, 0),
            }
        )
    )
    corridor_signals = signals.select("signal_id", "corridor_id")
    due_switches, corridor_signals, join_keys = salt_hot_keys(
        due_switches, corridor_signals, ["corridor_id"], ACCIDENTS_PER_SALT
    )
    return due_switches.join(corridor_signals, join_keys)


def run_signal_switching(
    spark: SparkSession, accidents: Feed, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the signal table from the accident feed and return the switch log.

    A critical accident holds its corridor from the report's arrival until the scene is cleared. Overlapping or
    adjacent holds are merged into one emergency. Time advances only with the feed, so a corridor is released
    once any report arrives after its emergency ends.
    """
    signals = load(spark, data_dir, "traffic_signals")
    signal_states = signal_table(spark, output_dir)
    emergency_table = KeyedTable(
        spark, f"{output_dir}/emergencies", ["corridor_id"], _EMERGENCIES_SCHEMA
    )
    switch_log = BatchLog(spark, f"{output_dir}/switches", SWITCHES_SCHEMA)
    signal_states.seed(signals.withColumn("corridor_mode", F.lit(NORMAL)))

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        emergencies = materialize(
            _update_emergencies(emergency_table.read(before=batch_id), reports)
        )
        if emergencies.isEmpty():
            return
        switches = switch_log.write(_build_due_switches(emergencies, signals), batch_id)
        latest_switches = first_per_key(switches, ["signal_id"], [F.desc("switch_no")])
        cycle_index = F.when(F.col("switch_no") > 1, 0).otherwise(F.col("cycle_index"))
        updates = latest_switches.join(
            signals.drop("corridor_id", "signal_state"), "signal_id"
        )
        signal_states.upsert(
            updates.withColumns(
                {"cycle_index": cycle_index, "last_change": F.col("switched_at")}
            ),
            batch_id,
        )
        emergency_table.upsert(
            first_per_key(emergencies, ["corridor_id"], [F.desc("n_switches")]),
            batch_id,
        )

    reports = accidents.read(spark, ACCIDENTS_SCHEMA).drop(
        "impact", "road_context", "remarks"
    )
    run_streams(
        spark,
        [accidents],
        build_foreach_batch_writer(reports, output_dir, "switches", process_batch),
    )
    return switch_log.read()
