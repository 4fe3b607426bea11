"""One-hot encoding of categorical features, with a vocabulary fitted on training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.series import Series
from roadpulse.sources.schemas import INT, LONG, TEXT, make_schema
from roadpulse.workspace import materialize

VOCABULARY_SCHEMA = make_schema(
    column_name=TEXT, value=TEXT, category_index=INT, n_rows=LONG
)


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their row counts, indexed from 0 in code point order."""
    strings_df = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    counts_df = materialize(
        unpivoted_df.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    numbered_df = (
        Series.of(counts_df, ["column_name"], ["value"]).numbered("place").rows
    )
    return numbered_df.withColumn(
        "category_index", (F.col("place") - 1).cast("int")
    ).select(*VOCABULARY_SCHEMA.names)


def vocabulary_summary(vocabulary: DataFrame) -> DataFrame:
    """Return each column's ``fill_value`` (its mode, with ties broken by lowest index) and ``n_categories``."""
    mode = F.min_by("value", F.struct(-F.col("n_rows"), "category_index"))
    return vocabulary.groupBy("column_name").agg(
        mode.alias("fill_value"), F.count("*").alias("n_categories")
    )


def encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<name>_code`` struct per column, with its ``filled_value``, ``category_index`` and ``one_hot``.

    Nulls are imputed with the fill value. Out-of-vocabulary values get a null index and an all-zero vector.
    """
    summary = {
        name: (fill_value, size)
        for name, fill_value, size in vocabulary_summary(vocabulary).collect()
    }
    for name in columns:
        fill_value, size = summary.get(name, (None, 0))
        categories_df = vocabulary.where(F.col("column_name") == name)
        index = F.col("_index")
        positions = F.slice(F.sequence(F.lit(0), F.lit(size)), 1, size)
        encoded = F.struct(
            F.col("_value").alias("filled_value"),
            index.alias("category_index"),
            F.transform(
                positions,
                lambda position: position.eqNullSafe(F.col("_index")).cast("int"),
            ).alias("one_hot"),
        )
        df = (
            df.withColumn(
                "_value", F.coalesce(F.col(name).cast("string"), F.lit(fill_value))
            )
            .join(
                categories_df.select("value", "category_index").toDF(
                    "_value", "_index"
                ),
                "_value",
                "left",
            )
            .select(*df.columns, encoded.alias(f"{name}_code"))
        )
    return df
