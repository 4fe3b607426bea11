"""A random forest bundled with its preprocessing, so features are prepared identically for training and scoring."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import is_finite
from roadpulse.models.encoding import VOCABULARY_SCHEMA, encode, learn_vocabulary
from roadpulse.models.forest import Forest, ForestSettings
from roadpulse.models.imputation import exact_medians
from roadpulse.models.split import lookup_by_class, stratified_sample
from roadpulse.operators.cleaning import split_columns_by_type
from roadpulse.sources import files
from roadpulse.sources.tables import read_table, write_table
from roadpulse.workspace import materialize, unique_folder_path

# Weights quantised to this step sum exactly in any order, which keeps distributed training reproducible.
_WEIGHT_GRID = 2.0**-24

LearnFills = Callable[[DataFrame, Sequence[str]], dict[str, float]]


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the given path."""


@dataclass(frozen=True)
class Target:
    """A prediction target: the ``label`` column, its ``classes`` and the ``key`` columns that identify a row."""

    key: Sequence[str]
    label: str
    classes: Sequence[str]


def probability_column(label: str) -> str:
    """Return the name of the probability column that :meth:`Classifier.score` adds for a class."""
    return f"p_{label.lower()}"


def balancing_weights(counts: dict[str, int]) -> dict[str, float]:
    """Compute per-class row weights that give every class the same total weight."""
    mean_count = sum(counts.values()) / len(counts)
    return {
        label: round(mean_count / count / _WEIGHT_GRID) * _WEIGHT_GRID
        for label, count in counts.items()
    }


@dataclass(frozen=True)
class Inputs:
    """A model's ordered features: numeric columns with fill values, and categorical columns with a vocabulary."""

    fills: dict[str, float]
    texts: list[str]
    vocabulary: DataFrame | None

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], learn_fills: LearnFills
    ) -> "Inputs":
        """Fit the fill values and vocabulary on training data."""
        numeric_cols, categorical_cols = split_columns_by_type(df, features)
        fill_values = learn_fills(df, numeric_cols)
        vocabulary = (
            materialize(learn_vocabulary(df, categorical_cols))
            if categorical_cols
            else None
        )
        return cls(
            {name: fill_values.get(name, 0.0) for name in numeric_cols},
            categorical_cols,
            vocabulary,
        )

    @property
    def names(self) -> list[str]:
        """The input column names, in feature vector order."""
        return [*self.fills, *self.texts]

    def numeric_values(self, df: DataFrame) -> list[Column]:
        """Return the numeric feature columns, imputing missing columns, nulls and non-finite values."""
        input_cols = set(df.columns)
        return [
            (
                F.when(is_finite(name), F.col(name)).otherwise(fill)
                if name in input_cols
                else F.lit(fill)
            ).alias(name)
            for name, fill in self.fills.items()
        ]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Assemble all features into the array column ``_inputs``."""
        input_cols = df.columns
        values = F.array(*self.numeric_values(df))
        if self.texts:
            df = df.withColumns(
                {name: F.lit(None) for name in self.texts if name not in input_cols}
            )
            df = encode(df, self.vocabulary, self.texts)
            values = F.concat(
                values,
                *[
                    F.col(f"{name}_code.one_hot").cast("array<double>")
                    for name in self.texts
                ],
            )
        return df.select(*input_cols, values.alias("_inputs"))


@dataclass(frozen=True)
class Classifier:
    """A saved random forest with its class labels and feature preprocessing.

    The model directory contains the MLlib ``forest``, the ``vocabulary`` of any categorical features, and
    ``manifest.json`` with the classes, the ordered features, their fill values and the training metadata.
    """

    labels: tuple[str, ...]
    inputs: Inputs
    forest: Forest

    @classmethod
    def train(
        cls,
        df: DataFrame,
        target: Target,
        features: Sequence[str],
        settings: ForestSettings,
        path: str | None = None,
        learn_fills: LearnFills = exact_medians,
    ) -> "Classifier":
        """Train a class-balanced forest and save it, overwriting any model at ``path``.

        Every row's label must be one of the target's classes. Without a path, the model is saved in the workspace.
        Fill values and vocabulary are fitted on all rows, even when the trees are trained on a sample.
        """
        spark = df.sparkSession
        class_counts = dict(df.groupBy(target.label).count().collect())
        if not class_counts or not features:
            raise ValueError(
                f"can't learn {target.label} from {sum(class_counts.values())} rows and {len(features)} inputs"
            )
        path = path or unique_folder_path(spark, "model")
        inputs = Inputs.learn(df, features, learn_fills)
        if sum(class_counts.values()) > settings.max_training_rows:
            sample_df = stratified_sample(
                df, target.label, target.key, settings.max_training_rows, settings.seed
            )
            df = materialize(sample_df)
            class_counts = dict(df.groupBy(target.label).count().collect())
        examples_df = inputs.assemble(df).select(
            F.struct(*target.key).alias("key"),
            F.col("_inputs").alias("inputs"),
            (
                F.array_position(F.lit(list(target.classes)), F.col(target.label)) - 1
            ).alias("label"),
            lookup_by_class(target.label, balancing_weights(class_counts), 1.0).alias(
                "weight"
            ),
        )
        forest = Forest.grow(
            examples_df,
            sum(class_counts.values()),
            len(target.classes),
            settings,
            f"{path}/forest",
        )
        if inputs.texts:
            write_table(inputs.vocabulary, f"{path}/vocabulary")
        manifest = {
            "labels": target.classes,
            "fills": inputs.fills,
            "texts": inputs.texts,
            "settings": asdict(settings),
            "fitted_rows": class_counts,
            "grove_nodes": forest.grove_nodes,
        }
        files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest, indent=2))
        return cls(tuple(target.classes), inputs, forest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved model."""
        if not files.exists(spark, f"{path}/manifest.json"):
            raise ModelNotFoundError(
                f"no model is saved at {path}; run its training job first"
            )
        manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        vocabulary = (
            read_table(spark, f"{path}/vocabulary", VOCABULARY_SCHEMA)
            if manifest["texts"]
            else None
        )
        inputs = Inputs(manifest["fills"], manifest["texts"], vocabulary)
        return cls(
            tuple(manifest["labels"]),
            inputs,
            Forest.load(spark, f"{path}/forest", manifest["grove_nodes"]),
        )

    @property
    def probability_columns(self) -> list[str]:
        """The probability columns, in the order of :attr:`labels`."""
        return [probability_column(label) for label in self.labels]

    def score(self, df: DataFrame, confidence: str = "confidence") -> DataFrame:
        """Add ``predicted``, its probability as ``confidence``, and one probability column per class."""
        scored_df = self.forest.with_chances(
            self.inputs.assemble(df), "_inputs", into="_chances"
        )
        probs = F.col("_chances")
        max_prob = F.array_max("_chances")
        return scored_df.select(
            *df.columns,
            F.element_at(
                F.lit(list(self.labels)), F.array_position(probs, max_prob).cast("int")
            ).alias("predicted"),
            max_prob.alias(confidence),
            *[probs[i].alias(name) for i, name in enumerate(self.probability_columns)],
        )
