"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from roadpulse.functions.motion import AXES

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extended(schema: StructType, **fields: DataType) -> StructType:
    """Return a new schema with the given fields appended."""
    return StructType([*schema, *make_schema(**fields)])


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each name to ``DoubleType``, for unpacking into :func:`make_schema`."""
    return dict.fromkeys(names, DOUBLE)


LOCATION_SCHEMA = make_schema(lat=DOUBLE, lon=DOUBLE)

TELEMETRY_SCHEMA = make_schema(
    reading_id=LONG,
    vehicle_id=LONG,
    trip_id=LONG,
    ts=TIME,
    **double_fields(*AXES),
    drive_mode=TEXT,
    received_at=TIME,
)

GPS_FIXES_SCHEMA = make_schema(
    fix_id=LONG,
    vehicle_id=LONG,
    ts=TIME,
    **double_fields("lat", "lon", "altitude", "speed_kmh", "heading_deg", "accuracy_m"),
    fix_source=TEXT,
    received_at=TIME,
)

DEVICE_MESSAGES_SCHEMA = make_schema(
    message_id=LONG, vehicle_id=LONG, payload=TEXT, received_at=TIME
)

MOTION_SAMPLES_SCHEMA = make_schema(
    row_id=LONG,
    recording_id=LONG,
    data_split=TEXT,
    **dict.fromkeys(AXES, TEXT),
    drive_class=TEXT,
    tick=LONG,
)

CRASH_CASES_SCHEMA = make_schema(
    row_id=LONG,
    caseno=TEXT,
    vehno=TEXT,
    occupant_id=LONG,
    caseyear=INT,
    mais=TEXT,
    iss=DOUBLE,
    fatal=DOUBLE,
    narrative=TEXT,
)

CASE_VEHICLES_SCHEMA = make_schema(
    row_id=LONG,
    caseno=TEXT,
    vehno=TEXT,
    caseyear=INT,
    **double_fields("dvest", "dvtotal", "dvlat", "dvlong", "energy", "impactsp"),
    **double_fields(
        "acctype",
        "bodytype",
        "curbwgt",
        "maneuver",
        "preevent",
        "premove",
        "preiloc",
        "preistab",
    ),
    **double_fields(
        "rollover",
        "rolldist",
        "rolintyp",
        "lanes",
        "lgtcond",
        "surcond",
        "surtype",
        "splimit",
    ),
    travelsp=TEXT,
    **double_fields(
        "weather", "relinter", "trafcont", "trafflow", "bagdepfv", "bagdepov"
    ),
    dvbasis=TEXT,
    dvconfid=TEXT,
)

CASE_DAMAGE_SCHEMA = make_schema(
    row_id=LONG,
    caseno=TEXT,
    vehno=TEXT,
    **double_fields("dvc1", "dvc2", "dvc3", "dvc4", "dvc5", "dvc6", "dvd", "dvl"),
    extent1=TEXT,
    extent2=TEXT,
    **double_fields("pdof1", "pdof2", "fire"),
)

VEHICLES_SCHEMA = make_schema(
    vehicle_id=LONG,
    vehicle_type=TEXT,
    loc=LOCATION_SCHEMA,
    speed_kmh=DOUBLE,
    heading_deg=DOUBLE,
    seen_at=TIME,
)

AMBULANCES_SCHEMA = make_schema(
    ambulance_id=LONG,
    loc=LOCATION_SCHEMA,
    unit_status=TEXT,
    assigned_accident=LONG,
    speed_kmh=DOUBLE,
)

ACCIDENTS_SCHEMA = make_schema(
    accident_id=LONG,
    ts=TIME,
    loc=LOCATION_SCHEMA,
    severity=TEXT,
    corridor_id=LONG,
    cleared_at=TIME,
    impact=make_schema(
        **double_fields("peak_acc", "peak_gyro"),
        duration_samples=INT,
        **double_fields(
            "max_acc_change",
            "mean_acc",
            "max_acc_x",
            "max_acc_y",
            "max_acc_z",
            "delta_v",
            "energy",
        ),
    ),
    road_context=make_schema(
        **double_fields(
            "vehicle_type", "speed_limit", "road_type", "lighting", "weather"
        )
    ),
    remarks=TEXT,
    received_at=TIME,
)

CORRIDORS_SCHEMA = make_schema(corridor_id=LONG, route=ArrayType(LOCATION_SCHEMA))

TRAFFIC_SIGNALS_SCHEMA = make_schema(
    signal_id=LONG,
    corridor_id=LONG,
    loc=LOCATION_SCHEMA,
    signal_state=TEXT,
    normal_cycle=ArrayType(TEXT),
    cycle_index=INT,
    last_change=TIME,
)

UNIT_LOGS_SCHEMA = make_schema(
    row_id=LONG, vehicle_id=LONG, file_name=TEXT, line_text=TEXT
)

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "gps_fixes": GPS_FIXES_SCHEMA,
    "device_messages": DEVICE_MESSAGES_SCHEMA,
    "motion_samples": MOTION_SAMPLES_SCHEMA,
    "crash_cases": CRASH_CASES_SCHEMA,
    "case_vehicles": CASE_VEHICLES_SCHEMA,
    "case_damage": CASE_DAMAGE_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "ambulances": AMBULANCES_SCHEMA,
    "accidents": ACCIDENTS_SCHEMA,
    "corridors": CORRIDORS_SCHEMA,
    "traffic_signals": TRAFFIC_SIGNALS_SCHEMA,
    "unit_logs": UNIT_LOGS_SCHEMA,
}

CASE_TABLES = ("crash_cases", "case_vehicles", "case_damage")
