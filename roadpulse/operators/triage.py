"""Deduplicate accident reports and map their severity to an emergency action."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import add_seconds
from roadpulse.functions.geo import is_valid, point
from roadpulse.functions.numbers import holds
from roadpulse.functions.severity import CRITICAL, MINOR, SERIOUS

LOG_ONLY = "LOG_ONLY"
ALERT_AUTHORITIES = "ALERT_AUTHORITIES"
FULL_EMERGENCY_RESPONSE = "FULL_EMERGENCY_RESPONSE"

# Maps severity to (action, operator message). Any other severity uses FALLBACK_RULE.
TRIAGE_RULES = {
    MINOR: (LOG_ONLY, "Minor accident detected. Logging event only."),
    SERIOUS: (ALERT_AUTHORITIES, "Serious accident detected. Alerting authorities."),
    CRITICAL: (
        FULL_EMERGENCY_RESPONSE,
        "CRITICAL: Life-threatening accident. Initiating full emergency response.",
    ),
}
FALLBACK_RULE = (LOG_ONLY, "Unknown severity. Logging event.")

# Assumed scene closure duration when the report has no valid clearance time.
DEFAULT_SCENE_S = 30 * 60


def is_critical() -> Column:
    """Return true where ``severity`` is exactly ``CRITICAL``."""
    return F.col("severity") == CRITICAL


def triage_columns() -> dict[str, Column]:
    """Build the action, message and required-service columns from ``severity``."""

    def lookup_rule_field(index: int) -> Column:
        matches = [
            F.when(F.col("severity") == severity, rule[index])
            for severity, rule in TRIAGE_RULES.items()
        ]
        return F.coalesce(*matches, F.lit(FALLBACK_RULE[index]))

    service_flags = ("requires_ambulance", "requires_v2v", "requires_green_corridor")
    return {
        "action": lookup_rule_field(0),
        "message": lookup_rule_field(1),
        **dict.fromkeys(service_flags, holds(is_critical())),
    }


def deduplicate_reports(accidents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per accident, selecting ``columns`` before deduplicating to reduce shuffle size.

    ``columns`` may also include the derived ``lat`` and ``lon`` (both null unless the position is valid)
    and ``released_at`` (the reported or assumed time at which the scene was cleared).
    """
    location = point("loc.")
    cleared_at = F.col("cleared_at")
    lat, lon = location.only_if(is_valid(location))
    released_at = F.when(cleared_at > F.col("ts"), cleared_at).otherwise(
        add_seconds("ts", DEFAULT_SCENE_S)
    )
    enriched = accidents.withColumns(
        {"lat": lat, "lon": lon, "released_at": released_at}
    )
    return enriched.select("accident_id", *columns).distinct()


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``loc`` is a valid position."""
    return df.where(is_valid(point("loc.")))


def triage_decisions(accidents: DataFrame) -> DataFrame:
    """Return the triage decision for each reported accident."""
    decision_columns = [expr.alias(name) for name, expr in triage_columns().items()]
    reports = deduplicate_reports(accidents, "ts", "severity", "lat", "lon")
    return reports.select(
        "accident_id", "ts", "severity", *decision_columns, "lat", "lon"
    )
