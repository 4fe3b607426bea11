"""Crash severity classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import as_column

MINOR, SERIOUS, CRITICAL = SEVERITIES = ("MINOR", "SERIOUS", "CRITICAL")


def severity_code(mais: Column | str) -> Column:
    """Map a Maximum Abbreviated Injury Scale (MAIS) score of 1-2, 3-4 or 5-6 to 0, 1 or 2; null otherwise."""
    mais = as_column(mais)
    return (
        F.when(mais.isin(1.0, 2.0), 0)
        .when(mais.isin(3.0, 4.0), 1)
        .when(mais.isin(5.0, 6.0), 2)
    )


def severity_label(mais: Column | str) -> Column:
    """Map a MAIS score to its severity label; null unless it is an integer from 1 to 6."""
    return F.get(F.lit(list(SEVERITIES)), severity_code(mais))


def delta_v_rule(dvtotal: Column | str) -> Column:
    """Classify severity from delta-v alone, as a baseline that any trained model should beat."""
    dvtotal = as_column(dvtotal)
    return F.when(dvtotal < 30, MINOR).when(dvtotal >= 70, CRITICAL).otherwise(SERIOUS)


def delta_v_scores(dvtotal: Column | str) -> dict[str, Column]:
    """Return per-class scores for the delta-v baseline, imputing nulls with a typical 50 km/h."""
    delta_v = F.coalesce(dvtotal, F.lit(50.0))
    return {MINOR: -delta_v, SERIOUS: -F.abs(delta_v - 50.0), CRITICAL: delta_v}
