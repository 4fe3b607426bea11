"""Named queries that take ``(spark, data_dir)`` and run each corpus operator on its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.llm import quality, token_rollup, toxicity, urls
from roadpulse.llm.decontamination import mark_contamination
from roadpulse.llm.labelled import is_held_out
from roadpulse.llm.licenses import scan_licenses
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import NearDuplicateSettings, find_near_duplicates
from roadpulse.llm.substrings import mark_repeats
from roadpulse.llm.tables import load, load_documents
from roadpulse.llm.token_counts import Tokenizer, count_tokens
from roadpulse.llm.top_k import top_inner_products
from roadpulse.sources.tables import create_small_df
from roadpulse.workspace import unique_folder_path

URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
NEAR_DUPLICATE_SETTINGS = NearDuplicateSettings(shingle_words=3, similarity=0.85)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the holdout set."""
    return load(spark, data_dir, "labels").where(~is_held_out())


def _predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _normalise_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " "))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(load_documents(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier 20-word passages, and hash the remaining text."""
    annotated = mark_repeats(load_documents(spark, data_dir))
    text_hash = F.sha2(_normalise_whitespace(F.col("repeats.text")), 256)
    return annotated.select(
        "doc_id", "repeats.n_words", "repeats.n_removed", text_hash.alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and hash of the matched items, and a contamination flag."""
    annotated = mark_contamination(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_small_df(spark, URL_RULES, StructType.fromDDL(urls.RULE_SCHEMA))
    return urls.judge_urls(load(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using rules trained without the holdout set."""
    documents = load_documents(spark, data_dir)
    model = quality.fit_quality(documents, training_labels(spark, data_dir))
    return _predictions(quality.score_quality(documents, model), quality.THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(
        load_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the holdout set."""
    documents = load_documents(spark, data_dir)
    model = toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    return _predictions(
        documents.withColumn("score", model.score()), toxicity.THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    return top_inner_products(embeddings.where(F.col("vec_id") % 100 == 0), embeddings)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document and token counts by source, language and tokenizer as the first batch of a new rollup.

    A null or empty text counts as a document with zero tokens.
    """
    counts = count_tokens(load_documents(spark, data_dir), Tokenizer.load(spark))
    rollup = token_rollup.TokenRollup(spark, unique_folder_path(spark, "token-totals"))
    rollup.commit(token_rollup.deltas_for_inserts(counts), 0)
    return rollup.totals()


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix with rebalanced sources, one row per sampled document and epoch."""
    return mix_sources(load_documents(spark, data_dir))
