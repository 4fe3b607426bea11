"""Exact Jaccard similarity joins on shingle sets: verify given pairs, or match components without a cross join.

``sets`` always has one row per ``doc_id`` with its distinct ``shingles``. Thresholds are fractions, so
comparisons use integer arithmetic and are exact at the boundary.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import Stage


def _meets_jaccard_threshold(
    similarity: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    overlap = overlap.cast("long")
    return (
        overlap * similarity.denominator
        >= (size - overlap + other_size) * similarity.numerator
    )


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Filter ``pairs`` to rows where the full sets of ``doc_id`` and ``other_id`` meet the similarity threshold."""
    left_sets = sets.select("doc_id", "shingles")
    right_sets = sets.select("doc_id", "shingles").toDF("other_id", "others")
    overlap = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(left_sets, "doc_id")
        .join(right_sets, "other_id")
        .where(
            _meets_jaccard_threshold(
                similarity, overlap, F.size("shingles"), F.size("others")
            )
        )
        .select(*pairs.columns)
    )


def _prefix_shingles(sets: DataFrame, similarity: Fraction, stage: Stage) -> DataFrame:
    """Return each set's prefix: shingles that could be its first match with a similar set in another component.

    Shingles confined to one component sort first, followed by the others in ascending frequency. ``rest`` counts
    a set's shingles from the current one onwards, an upper bound on the overlap if no earlier shingle matches.
    """
    occurrences = sets.select(
        "doc_id",
        "component_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = stage(
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component_id") < F.max("component_id")).alias("crosses"),
        )
        .where("crosses")
        .drop("crosses")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle")), asc=False
    )["shingle"]
    return (
        occurrences.join(shared_shingles, "shingle")
        .groupBy("doc_id", "component_id", "size")
        .agg(by_frequency_desc.alias("ordered"))
        .select(
            "doc_id",
            "component_id",
            "size",
            F.posexplode("ordered").alias("later", "shingle"),
        )
        .select(
            "shingle",
            "doc_id",
            "component_id",
            "size",
            (F.col("later") + 1).alias("rest"),
        )
        .where(
            _meets_jaccard_threshold(
                similarity, F.col("rest"), F.col("size"), F.col("rest")
            )
        )
    )


def links_across_components(
    sets: DataFrame, similarity: Fraction, stage: Stage
) -> DataFrame:
    """Return every pair of ``component_id`` values linked by sets that meet the similarity threshold.

    Prefix and positional filters (Xiao et al., WWW 2008) prune pairs that only share frequent passages, with no
    false negatives. Sets are first joined to one summary row per shingle, component and size, which avoids a
    quadratic self-join within large components.
    """
    prefixes = stage(_prefix_shingles(sets, similarity, stage))
    index_prefixes = prefixes.where(
        _meets_jaccard_threshold(
            similarity, F.col("rest"), F.col("size"), F.col("size")
        )
    ).toDF("shingle", "other_id", "other_component", "other_size", "other_rest")
    join_keys = ["shingle", "other_component", "other_size"]
    summaries = stage(
        index_prefixes.groupBy(*join_keys).agg(F.max("other_rest").alias("other_rest"))
    )
    positional_filter = _meets_jaccard_threshold(
        similarity, F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )
    candidates = (
        prefixes.join(summaries, "shingle")
        .where("component_id != other_component AND other_size <= size")
        .where(positional_filter)
        .drop("other_rest")
        .join(index_prefixes, join_keys)
        .where("other_size < size OR other_id < doc_id")
        .where(positional_filter)
        .select("doc_id", "other_id", "component_id", "other_component")
        .distinct()
    )
    return confirmed(candidates, sets, similarity).select(
        "component_id", "other_component"
    )
