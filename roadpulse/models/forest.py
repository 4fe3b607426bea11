"""Random forest training, persistence and scoring with MLlib.

MLlib coordinates every tree node from one thread, so a forest is trained as several subforests (``groves``) in
parallel. The trees are independent, so averaging the subforests' probabilities, weighted by tree count, is
equivalent to scoring with a single forest.
"""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.models.split import SEED
from roadpulse.operators.cleaning import computed_once
from roadpulse.workspace import materialize

DEEPEST_TREE = 30

_MAX_SUBFORESTS = 8
_MIN_SUBFOREST_TREES = 20
# Every partition sends a histogram per tree node, so small partitions help only if cores would otherwise be idle.
_FEW_ROWS, _MANY_ROWS = 10_000, 200_000

Subforest = RandomForestClassificationModel


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers the square root of the number of features.

    The forest is fitted on a seeded, stratified sample of at most ``max_training_rows`` rows, which bounds the
    size of the model sent to every scoring task. Scoring always covers all rows.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int = 1
    max_training_rows: int = 1_000_000
    seed: int = SEED


def subforest_path(path: str, index: int) -> str:
    """Return the storage path of the subforest with the given index."""
    return f"{path}/grove-{index}"


def _run_in_parallel[T](
    spark: SparkSession, func: Callable[[int], T], n_subforests: int
) -> list[T]:
    with ThreadPoolExecutor(n_subforests) as pool:
        return list(
            pool.map(inheritable_thread_target(spark)(func), range(n_subforests))
        )


@dataclass(frozen=True)
class Forest:
    """A saved forest with the node count of each subforest. The models are loaded once and cached for scoring."""

    spark: SparkSession
    path: str
    grove_nodes: list[int]

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        n_rows: int,
        n_classes: int,
        settings: ForestSettings,
        path: str,
    ) -> "Forest":
        """Train a forest and save each subforest as an MLlib model under ``path``.

        ``df`` has a unique ``key``, an ``inputs`` feature array, a zero-based ``label`` and a ``weight``.
        MLlib's bootstrap sampling depends on partitioning and ordering. Both are derived only from the keys
        and the row count, so the same rows produce the same forest on any cluster and after any retry.
        """
        n_subforests = min(
            math.ceil(settings.trees / _MIN_SUBFOREST_TREES), _MAX_SUBFORESTS
        )
        n_partitions = max(
            math.ceil(n_rows / _MANY_ROWS),
            min(math.ceil(n_rows / _FEW_ROWS), _MAX_SUBFORESTS // n_subforests),
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        train_df = materialize(
            df.repartition(n_partitions, "key")
            .sortWithinPartitions("key")
            .select(
                array_to_vector(F.col("inputs")).alias("features"),
                F.col("label").cast("double").alias("label", metadata=label_metadata),
                "weight",
            )
        )

        def train_subforest(index: int) -> int:
            model = RandomForestClassifier(
                weightCol="weight",
                numTrees=len(range(index, settings.trees, n_subforests)),
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.min_leaf_rows,
                featureSubsetStrategy="sqrt",
                # Cache each row's node ID to avoid sending the partially built trees with every task.
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so space the subforest seeds apart to avoid overlap.
                seed=settings.seed + index * (n_partitions + 1),
            ).fit(train_df)
            model.write().overwrite().save(subforest_path(path, index))
            # A freshly fitted model holds a reference to its session, so only the saved copy is used for scoring.
            return model.totalNumNodes

        return cls(
            df.sparkSession,
            path,
            _run_in_parallel(df.sparkSession, train_subforest, n_subforests),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, grove_nodes: Sequence[int]
    ) -> "Forest":
        """Load the subforests and validate their node counts against those recorded during training."""
        forest = cls(spark, path, list(grove_nodes))
        if [
            subforest.totalNumNodes for subforest in forest.groves
        ] != forest.grove_nodes:
            raise ValueError(f"the forest at {path} is incomplete; train it again")
        return forest

    @cached_property
    def groves(self) -> list[Subforest]:
        """The MLlib subforest models, each configured to output only its own probability column."""

        def load_subforest(index: int) -> Subforest:
            model = Subforest.load(subforest_path(self.path, index)).setFeaturesCol(
                "_features"
            )
            return (
                model.setProbabilityCol(f"_grove_{index}")
                .setRawPredictionCol("")
                .setPredictionCol("")
            )

        return _run_in_parallel(self.spark, load_subforest, len(self.grove_nodes))

    def with_chances(self, df: DataFrame, features_col: str, into: str) -> DataFrame:
        """Add the class probabilities as the array column ``into``. The feature array must not contain nulls."""
        scored_df = computed_once(
            df.withColumn("_features", array_to_vector(F.col(features_col))),
            "_features",
        )
        n_trees = {
            subforest.getProbabilityCol(): subforest.getNumTrees
            for subforest in self.groves
        }
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
        scored_df = computed_once(
            scored_df.withColumns(
                {name: vector_to_array(F.col(name)) for name in n_trees}
            ),
            *n_trees,
        )
        probs = [
            sum(F.col(name)[label] * count for name, count in n_trees.items())
            / sum(n_trees.values())
            for label in range(self.groves[0].numClasses)
        ]
        return scored_df.select(*df.columns, F.array(*probs).alias(into))
