"""Build a labelled training table from the three raw crash investigation exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numbers import nan_to_null
from roadpulse.functions.severity import severity_code, severity_label
from roadpulse.operators.cleaning import (
    conform_to_schema,
    first_per_key,
    nullify_unknown_codes,
    to_numeric,
    union_all,
)
from roadpulse.operators.skew import lookup_join
from roadpulse.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    double_fields,
    extended,
    make_schema,
)

# Column names of the investigation exports.
VEHICLE_FEATURES = (
    "dvest",
    "dvtotal",
    "dvlat",
    "dvlong",
    "energy",
    "impactsp",
    "acctype",
    "bodytype",
    "curbwgt",
    "maneuver",
    "preevent",
    "premove",
    "preiloc",
    "preistab",
    "rollover",
    "rolldist",
    "rolintyp",
    "lanes",
    "lgtcond",
    "surcond",
    "surtype",
    "splimit",
    "travelsp",
    "weather",
    "relinter",
    "trafcont",
    "trafflow",
    "bagdepfv",
    "bagdepov",
)
DAMAGE_FEATURES = (
    "dvc1",
    "dvc2",
    "dvc3",
    "dvc4",
    "dvc5",
    "dvc6",
    "dvd",
    "dvl",
    "extent1",
    "extent2",
    "pdof1",
    "pdof2",
    "fire",
)
DERIVED_FEATURES = ("abs_dvlat", "abs_dvlong", "dv_component_mag")
FEATURES = VEHICLE_FEATURES + DAMAGE_FEATURES + DERIVED_FEATURES

IDENTIFIERS = ("caseno", "vehno", "occupant_id")
HOSPITAL_OUTCOMES = ("mais", "iss", "fatal")
OUTCOMES = (*HOSPITAL_OUTCOMES, "severity", "severity_code")

# Inputs to live severity scoring: the features that can be estimated at the crash site.
LIVE_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in ("impactsp", "rolldist", "weather", "bagdepfv", "bagdepov")
)

# Sentinel values that investigators enter for "unknown" or "not applicable".
_MEASURES = (
    "dvest",
    "dvtotal",
    "dvlat",
    "dvlong",
    "energy",
    "impactsp",
    "curbwgt",
    "rolldist",
    "travelsp",
    "splimit",
)
UNKNOWN_VALUE_CODES = {
    **dict.fromkeys(_MEASURES, (777.0, 888.0, 998.0, 999.0)),
    **dict.fromkeys(("pdof1", "pdof2"), (998.0, 999.0)),
}

SEVERITY_TABLE_SCHEMA = make_schema(
    row_id=LONG,
    caseno=TEXT,
    vehno=DOUBLE,
    occupant_id=LONG,
    **double_fields(*FEATURES, *HOSPITAL_OUTCOMES),
    severity=TEXT,
    severity_code=INT,
)


def with_vehicle_key(export: DataFrame) -> DataFrame:
    """Cast ``vehno`` to double and add the null-safe join key ``vehicle_key``.

    A single non-null key lets the deduplication and the join share a shuffle, which a null-safe
    comparison of the two raw columns would not. Adding 0.0 normalises -0.0 to 0.0 before the string cast.
    """
    case_prefix = F.concat(F.col("caseno").cast("string"), F.lit("/"))
    vehicle_no = (F.col("vehno") + 0.0).cast("string")
    return to_numeric(export, ["vehno"]).withColumn(
        "vehicle_key", F.concat_ws("", case_prefix, vehicle_no)
    )


def get_first_vehicle_records(export: DataFrame) -> DataFrame:
    """Return the first record for each vehicle, with its original columns and values."""
    keyed = with_vehicle_key(export.withColumn("stored_vehno", F.col("vehno")))
    deduplicated = first_per_key(keyed, ["vehicle_key"], ["row_id"])
    return deduplicated.withColumn("vehno", F.col("stored_vehno")).select(
        *export.columns
    )


def count_record_versions(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first ``row_id``, record count and distinct version count per table and vehicle."""

    def count_versions(table_name: str, export: DataFrame) -> DataFrame:
        value_columns = [
            nan_to_null(field.name) if field.dataType == DOUBLE else F.col(field.name)
            for field in export.schema
            if field.name not in ("row_id", "caseno", "vehno")
        ]
        return (
            to_numeric(export, ["vehno"])
            .groupBy("caseno", "vehno", *value_columns)
            .agg(F.min("row_id").alias("row_id"), F.count("*").alias("n_records"))
            .groupBy("caseno", "vehno")
            .agg(
                F.min("row_id").alias("row_id"),
                F.sum("n_records").alias("n_records"),
                F.count("*").alias("n"),
            )
            .select(
                F.lit(table_name).alias("table_name"),
                "row_id",
                "caseno",
                "vehno",
                "n_records",
                "n",
            )
            .withColumnRenamed("n", "n_versions")
        )

    return union_all(
        count_versions(table_name, export) for table_name, export in exports.items()
    )


def label_cases(cases: DataFrame) -> DataFrame:
    """Keep occupants with a known injury grade, cast their outcomes to double and add the severity class."""
    return (
        to_numeric(cases, HOSPITAL_OUTCOMES)
        .where(F.col("mais").isin(1.0, 2.0, 3.0, 4.0, 5.0, 6.0))
        .withColumns(
            {"severity": severity_label("mais"), "severity_code": severity_code("mais")}
        )
    )


def derive_delta_v_features() -> dict[str, Column]:
    """Return the features derived from lateral and longitudinal delta-v."""
    lateral = F.col("dvlat")
    longitudinal = F.col("dvlong")
    return {
        "abs_dvlat": F.abs(lateral),
        "abs_dvlong": F.abs(longitudinal),
        "dv_component_mag": F.sqrt(lateral * lateral + longitudinal * longitudinal),
    }


def severity_table(
    cases: DataFrame, vehicles: DataFrame, damage: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each occupant with a known injury grade to the first matching vehicle and damage record.

    Feature columns missing from an export are null. ``keep`` lists extra columns to pass through from ``cases``.
    """

    def prepare_features(
        export: DataFrame, feature_names: tuple[str, ...]
    ) -> DataFrame:
        present = [name for name in feature_names if name in export.columns]
        null_columns = [
            F.lit(None).cast("double").alias(name)
            for name in feature_names
            if name not in present
        ]
        deduplicated = first_per_key(
            with_vehicle_key(export), ["vehicle_key"], ["row_id"]
        )
        return nullify_unknown_codes(
            to_numeric(deduplicated, present).select(
                "vehicle_key", *present, *null_columns
            ),
            UNKNOWN_VALUE_CODES,
        )

    occupants = with_vehicle_key(label_cases(cases)).drop(*FEATURES)
    feature_tables = [
        prepare_features(vehicles, VEHICLE_FEATURES),
        prepare_features(damage, DAMAGE_FEATURES),
    ]
    joined = lookup_join(
        occupants,
        feature_tables,
        ["vehicle_key"],
        "row_id",
        like=with_vehicle_key(cases),
    )
    schema = extended(
        SEVERITY_TABLE_SCHEMA, **{name: cases.schema[name].dataType for name in keep}
    )
    return conform_to_schema(joined.withColumns(derive_delta_v_features()), schema)


def audit_case_joins(
    cases: DataFrame, vehicles: DataFrame, damage: DataFrame
) -> DataFrame:
    """Per case year, count the rows dropped for an unknown injury grade and the join coverage of the rest."""

    def get_distinct_keys(export: DataFrame, flag_name: str) -> DataFrame:
        return (
            with_vehicle_key(export)
            .select("vehicle_key")
            .distinct()
            .withColumn(flag_name, F.lit(True))
        )

    has_null_key = (F.col("caseno").isNull() | F.col("vehno").isNull()).alias(
        "has_null_key"
    )
    occupant_counts = (
        with_vehicle_key(to_numeric(cases, ["mais"]))
        .groupBy(
            "caseyear",
            "vehicle_key",
            has_null_key,
            severity_code("mais").isNotNull().alias("kept"),
        )
        .count()
        .join(get_distinct_keys(vehicles, "has_vehicle"), "vehicle_key", "left")
        .join(get_distinct_keys(damage, "has_damage"), "vehicle_key", "left")
    )
    has_valid_mais = F.col("kept")
    has_vehicle = F.col("has_vehicle")
    has_damage = F.col("has_damage")
    conditions = {
        "n_cases": F.lit(True),
        "n_bad_mais": ~has_valid_mais,
        "n_kept": has_valid_mais,
        "n_with_vehicle": has_valid_mais & has_vehicle,
        "n_with_damage": has_valid_mais & has_damage,
        "n_with_neither": has_valid_mais & has_vehicle.isNull() & has_damage.isNull(),
        "n_null_key": has_valid_mais & F.col("has_null_key"),
    }
    return occupant_counts.groupBy("caseyear").agg(
        *[
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def is_training_year(export: DataFrame) -> Column:
    """Return the training split predicate: ``caseyear`` is null or is not the export's latest year."""
    latest_year = export.agg(F.max("caseyear")).first()[0]
    return F.coalesce(F.col("caseyear") != F.lit(latest_year), F.lit(True))
