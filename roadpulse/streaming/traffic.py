"""Streaming alerts for vehicles near accidents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import seconds_between
from roadpulse.functions.geo import haversine_m, is_valid, point
from roadpulse.operators.alerts import RADIO_RANGE_M, is_ordinary
from roadpulse.operators.broadcasts import repeat_broadcasts
from roadpulse.operators.dispatch import get_active_responses
from roadpulse.operators.proximity import CELL, Grid, is_within
from roadpulse.operators.triage import is_critical
from roadpulse.sources import files
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.logs import BatchLog
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    DOUBLE,
    GPS_FIXES_SCHEMA,
    INT,
    LONG,
    TIME,
    make_schema,
)
from roadpulse.sources.tables import load
from roadpulse.streaming.feed import (
    Feed,
    checkpoint_folder,
    run_streams,
    build_foreach_batch_writer,
)
from roadpulse.workspace import materialize

WARNING_PERIOD_S = 30 * 60
CLOCK_TOLERANCE_S = 10 * 60
# Each cell's GPS fixes are salted to reduce skew. This default applies unless the feed's archive provides an estimate.
CELL_SALTS = 4
FIXES_PER_SALT = 100_000

BROADCASTS_SCHEMA = make_schema(
    ambulance_id=LONG,
    elapsed_s=INT,
    accident_id=LONG,
    broadcast_at=TIME,
    **dict.fromkeys(
        ("n_approaching", "n_accident_ahead", "n_corridor", "n_in_zone"), LONG
    ),
)
TRAFFIC_ALERTS_SCHEMA = make_schema(
    accident_id=LONG,
    vehicle_id=LONG,
    fix_id=LONG,
    alert_ts=TIME,
    distance_m=DOUBLE,
    n_fixes=LONG,
)


def run_repeat_broadcasts(
    spark: SparkSession, accidents: Feed, data_dir: str, output_dir: str
) -> DataFrame:
    """Log the repeated broadcasts of ambulances dispatched to incoming accidents, and return the log."""
    ambulances = load(spark, data_dir, "ambulances")
    vehicles = load(spark, data_dir, "vehicles")
    key_schema = make_schema(ambulance_id=LONG, accident_id=LONG)
    responses_table = KeyedTable(
        spark, f"{output_dir}/responses", key_schema.names, key_schema
    )
    broadcast_log = BatchLog(spark, f"{output_dir}/broadcasts", BROADCASTS_SCHEMA)

    def write_broadcasts(batch_df: DataFrame, batch_id: int) -> None:
        new_responses = materialize(
            responses_table.unknown(
                get_active_responses(ambulances, batch_df), batch_id
            )
        )
        if not new_responses.isEmpty():
            broadcast_log.write(repeat_broadcasts(new_responses, vehicles), batch_id)
            responses_table.upsert(new_responses, batch_id)

    reports = accidents.read(spark, ACCIDENTS_SCHEMA).drop(
        "impact", "road_context", "remarks"
    )
    run_streams(
        spark,
        [accidents],
        build_foreach_batch_writer(reports, output_dir, "broadcasts", write_broadcasts),
    )
    return broadcast_log.read()


def _deduplicate_within_tolerance(
    df: DataFrame,
    wanted: Column,
    id_column: str,
    time_column: str,
    *columns: Column | str,
) -> DataFrame:
    """Deduplicate rows that match ``wanted`` and whose device time is within tolerance of their arrival time.

    The watermark delay is long enough that none of these rows is late. Rows that fail ``wanted`` also advance
    the watermark, so it does not stall when nothing matches.
    """
    within_tolerance = F.abs(seconds_between("ts", "received_at")) <= CLOCK_TOLERANCE_S
    delay = f"{2 * CLOCK_TOLERANCE_S + 1} seconds"
    watermarked_df = (
        df.where(within_tolerance)
        .withColumn(time_column, F.col("ts"))
        .withWatermark(time_column, delay)
    )
    # Spark pushes a filter below the watermark unless it references the watermarked column.
    filtered_df = watermarked_df.where(
        F.when(F.col(time_column) >= F.col("ts"), wanted)
    )
    return filtered_df.select(id_column, time_column, *columns).dropDuplicates(
        [id_column, time_column]
    )


def _period_index(time_column: str) -> Column:
    return F.floor(F.unix_seconds(time_column) / WARNING_PERIOD_S)


def join_fixes_to_accidents(
    accidents: DataFrame, fixes: DataFrame, salts: int = CELL_SALTS
) -> DataFrame:
    """Join each critical accident to the GPS fixes within radio range during its warning period.

    The stream-stream join is keyed by grid cell, period and salt. Its time bounds let Spark evict state on both sides.
    """
    grid = Grid(RADIO_RANGE_M)
    is_critical_site = is_valid(point("loc.")) & is_critical()
    sites = _deduplicate_within_tolerance(
        accidents,
        is_critical_site,
        "accident_id",
        "accident_ts",
        *point("loc.").named("site_"),
    )
    salted_sites = (
        grid.with_cells_near(sites, point("site_"), RADIO_RANGE_M)
        .withColumnRenamed(CELL, "site_cell")
        .withColumn(
            "site_period",
            F.explode(
                F.array(_period_index("accident_ts"), _period_index("accident_ts") + 1)
            ),
        )
        .withColumn("site_salt", F.explode(F.lit(list(range(salts)))))
    )
    salted_fixes = _deduplicate_within_tolerance(
        fixes, is_valid(point()), "fix_id", "alert_ts", "vehicle_id", "lat", "lon"
    ).withColumns(
        {
            "cell": grid.cell_of(point()),
            "period": _period_index("alert_ts"),
            "salt": F.pmod(F.hash("fix_id"), F.lit(salts)),
        }
    )
    join_conditions = [
        *[F.col(f"site_{key}") == F.col(key) for key in ("cell", "period", "salt")],
        F.col("alert_ts") >= F.col("accident_ts"),
        F.col("alert_ts")
        <= F.col("accident_ts") + F.expr(f"INTERVAL {WARNING_PERIOD_S} SECONDS"),
        is_within(point("site_"), point(), RADIO_RANGE_M),
    ]
    distance = haversine_m(point("site_"), point()).alias("distance_m")
    return salted_sites.join(salted_fixes, join_conditions).select(
        "accident_id", "vehicle_id", "fix_id", "alert_ts", distance
    )


def _get_or_init_salt_count(
    spark: SparkSession, fixes: Feed, output_dir: str, wanted: int | None
) -> int:
    """Return the salt count, persisting it on the first run because the stream's state is keyed by salt."""
    path = f"{checkpoint_folder(output_dir, 'alerts')}-salts"
    if not files.exists(spark, path):
        if wanted is None and fixes.like is not None:
            group_keys = Grid(RADIO_RANGE_M).cell_of(point()), _period_index("ts")
            max_fix_count = (
                fixes.like.where(is_valid(point()))
                .groupBy(*group_keys)
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            wanted = math.ceil((max_fix_count or 1) / FIXES_PER_SALT)
        files.write_text(spark, path, str(wanted or CELL_SALTS))
    return int(files.read_text(spark, path))


def run_traffic_alerts(
    spark: SparkSession,
    accidents: Feed,
    fixes: Feed,
    data_dir: str,
    output_dir: str,
    salts: int | None = None,
) -> DataFrame:
    """Upsert one alert per critical accident and nearby non-ambulance vehicle, and return the alerts."""
    ambulances = (
        load(spark, data_dir, "vehicles").where(~is_ordinary()).select("vehicle_id")
    )
    key_columns = ["accident_id", "vehicle_id"]
    alerts_table = KeyedTable(
        spark, f"{output_dir}/alerts", key_columns, TRAFFIC_ALERTS_SCHEMA
    )

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        first_fix = F.min(F.struct("alert_ts", "fix_id", "distance_m")).alias("first")
        return (
            df.groupBy(*key_columns)
            .agg(first_fix, F.sum("n_fixes").alias("n_fixes"))
            .select(*key_columns, "first.*", "n_fixes")
        )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_alerts = materialize(
            aggregate_alerts(batch_df.withColumn("n_fixes", F.lit(1)))
        )
        if not batch_alerts.isEmpty():
            non_ambulance_alerts = batch_alerts.join(
                ambulances, "vehicle_id", "left_anti"
            )
            combined_alerts = alerts_table.known(
                batch_alerts, before=batch_id
            ).unionByName(non_ambulance_alerts)
            alerts_table.upsert(aggregate_alerts(combined_alerts), batch_id)

    salts = _get_or_init_salt_count(spark, fixes, output_dir, salts)
    joined_df = join_fixes_to_accidents(
        accidents.read(spark, ACCIDENTS_SCHEMA),
        fixes.read(spark, GPS_FIXES_SCHEMA),
        salts,
    )
    run_streams(
        spark,
        [fixes, accidents],
        build_foreach_batch_writer(joined_df, output_dir, "alerts", upsert_alerts),
    )
    return alerts_table.read()
