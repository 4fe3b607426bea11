"""Corpus table loaders and document transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.sources import files
from roadpulse.sources.tables import find_table, read_raw_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table with all of its stored columns."""
    return read_raw_table(
        spark, find_table(spark, data_dir, name), StructType.fromDDL(SCHEMAS[name])
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents. Text processing is CPU-heavy, so repartition tables too small for one split per core."""
    documents = load(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = files.total_bytes(spark, find_table(spark, data_dir, "documents"))
    return (
        documents.repartition(n_cores)
        if n_bytes < n_cores * _MIN_SPLIT_BYTES
        else documents
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def apply_text_removals(
    documents: DataFrame, text: Column, n_words: Column, n_removed: Column
) -> DataFrame:
    """Update ``text`` (and ``n_chars``, if present) where words were removed; drop rows with all words removed."""
    updates = (
        {"text": text, "n_chars": F.length(text)}
        if "n_chars" in documents.columns
        else {"text": text}
    )
    return documents.where((n_removed == 0) | (n_removed < n_words)).withColumns(
        {
            name: F.when(n_removed > 0, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
