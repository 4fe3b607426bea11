"""Select labelled documents for classifier training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 25% holdout set reserved for model evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def training_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning their ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1, conflicting labels and labels with no matching document are excluded.
    Rows are deduplicated. The ``draw`` column holds the hash that determines the sampling order.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
    sampled_df = (
        valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = documents.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))
