"""Detect near-duplicate documents with min-max hash LSH, verifying candidates against their full shingle sets.

No step generates all pairs in a bucket or collects its members into one task:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket is assigned a pivot, and each representative is compared with the few documents that are the
   pivot of several of its buckets. This connects most of a duplicate cluster at a cost linear in its size.
3. Members of buckets that still span multiple components go through an exact, filtered similarity join across
   components, so no matching pair within a bucket is missed.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components, with_component
from roadpulse.llm.minhash import MinMaxHash, shingle_set
from roadpulse.llm.set_join import confirmed, links_across_components
from roadpulse.workspace import Stage, scratch, stage_to_parquet

_MAX_PIVOTS = 8


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``similarity``. The false negative probability is ``miss`` at the threshold and much lower above it.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss: float = 1e-6
    permutations_per_band: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.permutations_per_band) < 1:
            raise ValueError("shingle_words and permutations_per_band must be positive")
        if not (0 < self.similarity <= 1 and 0 < self.miss < 1):
            raise ValueError("similarity and miss must lie between 0 and 1")

    @property
    def hashing(self) -> MinMaxHash:
        """The min-max hash scheme derived from these settings."""
        return MinMaxHash.reaching(
            self.similarity, self.miss, self.permutations_per_band
        )


def _shared_buckets(representatives: DataFrame, stage: Stage) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket size ``count`` for buckets with more than one member."""
    members = representatives.select(F.explode("buckets").alias("bucket"), "doc_id")
    return members.join(
        stage(members.groupBy("bucket").count().where("count > 1")), "bucket"
    )


def _pivot_pairs(members: DataFrame, min_buckets: int, stage: Stage) -> DataFrame:
    """Pair each document with every other document that is the pivot of at least ``min_buckets`` of its buckets.

    A bucket's pivot is the member with the highest centrality, defined as the total size of that member's buckets.
    """
    centrality = members.groupBy("doc_id").agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("own")
    )
    pivots = stage(
        centrality.select("doc_id", "centrality", F.explode("own").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"].alias("other_id")
        )
    )
    pair_counts = (
        members.join(pivots, "bucket")
        .where("doc_id != other_id")
        .groupBy("doc_id", "other_id")
        .count()
    )
    return pair_counts.where(F.col("count") >= min_buckets).drop("count")


def _component_mappings(
    texts: DataFrame,
    representatives: DataFrame,
    settings: NearDuplicateSettings,
    stage: Stage,
) -> list[DataFrame]:
    """Return two mappings that, applied in order, resolve each representative to its connected component."""
    threshold = Fraction(settings.similarity).limit_denominator(10**6)
    members = stage(_shared_buckets(representatives, stage))
    doc_shingles = stage(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", shingle_set("text", settings.shingle_words).alias("shingles"))
    )
    candidate_pairs = _pivot_pairs(
        members, math.ceil(settings.hashing.bands / _MAX_PIVOTS), stage
    )
    pivot_components = connected_components(
        confirmed(candidate_pairs, doc_shingles, threshold), stage
    )

    split_buckets = stage(
        with_component(members, pivot_components)
        .groupBy("bucket")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_divided"))
        .where("is_divided")
    )
    unresolved = doc_shingles.join(
        members.join(split_buckets, "bucket").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    cross_edges = links_across_components(
        stage(with_component(unresolved, pivot_components)), threshold, stage
    )
    return [pivot_components, connected_components(cross_edges, stage)]


def find_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its cluster) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a single shingle.
    Null and blank texts have no shingles and never match. Duplicate rows are treated as one document and all get
    the same result. Rows with a null ID are excluded from comparison, have a null component and are kept.
    """
    texts = documents.select("doc_id", "text")
    with scratch(documents.sparkSession, "near-duplicates") as stage:
        sketch = settings.hashing.sketch("text", settings.shingle_words).alias("sketch")
        sketches = stage(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        representatives = stage(
            sketches.where(is_eligible)
            .groupBy("fingerprint", "buckets")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        fingerprint_components = representatives.select(
            "fingerprint", F.col("doc_id").alias("component_id")
        )
        for mapping in _component_mappings(texts, representatives, settings, stage):
            fingerprint_components = with_component(
                fingerprint_components, mapping, of="component_id"
            )

        clustered = sketches.where(is_eligible).join(
            fingerprint_components, "fingerprint"
        )
        skipped = sketches.where(~is_eligible).withColumn(
            "component_id", F.col("doc_id")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return stage_to_parquet(
            clustered.unionByName(skipped).select(
                "doc_id", "n_shingles", "component_id", is_kept
            ),
            "components",
        )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest ID in each cluster. See :func:`find_near_duplicates`."""
    duplicate_ids = (
        find_near_duplicates(documents, settings).where(~F.col("kept")).select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
