"""Convert vehicles, ambulances and signals to nested records with a common schema for downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import is_valid, point
from roadpulse.functions.numbers import finite_or_null
from roadpulse.operators.cleaning import union_all
from roadpulse.sources.schemas import DOUBLE, LOCATION_SCHEMA, LONG, TEXT, make_schema

ENTITY_SCHEMA = make_schema(
    category=TEXT,
    loc=LOCATION_SCHEMA,
    speed_kmh=DOUBLE,
    heading_deg=DOUBLE,
    assigned_accident=LONG,
    messages_received=LONG,
)
ENTITY_RECORDS_SCHEMA = make_schema(
    entity_kind=TEXT, entity_id=LONG, entity=ENTITY_SCHEMA
)


def _to_entity_records(
    df: DataFrame, kind: str, id_column: str, **fields: Column
) -> DataFrame:
    fields["loc"] = F.when(is_valid(point("loc.")), F.col("loc"))
    entity = F.struct(
        *[
            fields.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ENTITY_SCHEMA
        ]
    )
    return df.select(
        F.lit(kind).alias("entity_kind"),
        F.col(id_column).alias("entity_id"),
        entity.alias("entity"),
    )


def build_entity_records(
    vehicles: DataFrame,
    ambulances: DataFrame,
    signals: DataFrame,
    message_counts: DataFrame,
) -> DataFrame:
    """Build one JSON-serializable record per entity. ``message_counts`` provides each vehicle's ``n_messages``."""
    speed = finite_or_null("speed_kmh")
    return union_all(
        [
            _to_entity_records(
                vehicles.join(
                    message_counts.select("vehicle_id", "n_messages"), "vehicle_id"
                ),
                "vehicle",
                "vehicle_id",
                category=F.col("vehicle_type"),
                speed_kmh=speed,
                heading_deg=finite_or_null("heading_deg"),
                messages_received=F.col("n_messages"),
            ),
            _to_entity_records(
                ambulances,
                "ambulance",
                "ambulance_id",
                category=F.col("unit_status"),
                speed_kmh=speed,
                assigned_accident=F.col("assigned_accident"),
            ),
            _to_entity_records(
                signals, "signal", "signal_id", category=F.col("signal_state")
            ),
        ]
    )
