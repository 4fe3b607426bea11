"""Mix the sources of a corpus using temperature-scaled sampling weights.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions and
0 makes them uniform. The exponent is found by bisection. Each source then fills its token quota from blocks of
documents, which get a new seeded shuffle every epoch. No document is repeated until every document from its
source has been sampled once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.llm.tables import unique_column_name
from roadpulse.llm.words import CASE_SENSITIVE_TABLE, Words, apply_text_udf
from roadpulse.workspace import Stage, scratch, stage_to_parquet

_BLOCKS_PER_BUCKET = 1_024


@dataclass(frozen=True)
class MixSettings:
    """Targets and limits for source mixing.

    Weights stay as close as possible to the original proportions while reaching ``target_entropy`` times the
    entropy of uniform weights. The exponent is then increased if any source would exceed ``max_epochs`` epochs.
    ``budget_tokens`` is the output size and defaults to the corpus size. Blocks of the largest source hold about
    ``block_tokens`` tokens.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if (
            self.max_epochs <= 0
            or self.block_tokens <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "max_epochs and block_tokens must be positive, and budget_tokens not negative"
            )


def _nearest_feasible_exponent(
    is_feasible: Callable[[float], bool], wanted: float, safe: float
) -> float:
    """Find the feasible exponent closest to ``wanted`` by bisection. ``safe`` must be feasible."""
    if is_feasible(wanted):
        return wanted
    for _ in range(50):
        midpoint = (wanted + safe) / 2
        wanted, safe = (wanted, midpoint) if is_feasible(midpoint) else (midpoint, safe)
    return safe


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: float, settings: MixSettings
) -> float:
    """Choose the sampling exponent for a corpus where ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= settings.target_entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= settings.max_epochs

    if budget > settings.max_epochs * (source_counts @ sizes):
        raise ValueError(
            f"{budget:.0f} tokens are more than {settings.max_epochs} epochs of the corpus"
        )
    return _nearest_feasible_exponent(
        is_within_max_epochs,
        _nearest_feasible_exponent(meets_entropy_target, 1.0, safe=0.0),
        safe=1.0,
    )


def source_quotas(
    token_counts: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute ``source_tokens``, ``exponent``, ``weight`` and the token ``quota`` for each non-empty ``source``.

    ``token_counts`` has ``source`` and ``n_tokens`` columns. Only distinct source sizes are collected to the
    driver, and a corpus of T tokens has fewer than sqrt(2T) of them, regardless of the number of sources.
    """
    source_tokens = F.col("source_tokens")
    sources = (
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
        .where(source_tokens > 0)
    )
    histogram = (
        sources.groupBy(source_tokens).count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = (
        counts @ sizes if settings.budget_tokens is None else settings.budget_tokens
    )
    exponent = choose_exponent(sizes, counts, budget, settings) if len(sizes) else 1.0
    normaliser = float(counts @ sizes**exponent) or 1.0
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": F.pow(source_tokens, exponent) / normaliser,
            "quota": F.floor(
                F.pow(source_tokens, exponent) * (float(budget) / normaliser)
            ),
        }
    )


def _tokens_before(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")


def _schedule_blocks(
    blocks: DataFrame, quotas: DataFrame, n_blocks: int, seed: int, stage: Stage
) -> DataFrame:
    """Return one row per scheduled block and ``epoch``, with its cumulative token offset in the source as ``start``.

    Each epoch hashes the blocks into buckets (``shelf``) and sorts within each bucket. Running totals are computed
    within and across buckets, so that no single task has to sort all blocks of a source.
    """
    last_epoch = F.greatest(
        F.ceil(F.col("quota") / F.col("source_tokens")) - 1, F.lit(0)
    ).cast("int")
    epoch_blocks = (
        blocks.join(quotas, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64("source", "block", "epoch", F.lit(seed)))
        .withColumn(
            "shelf", F.pmod("turn", F.lit(math.ceil(n_blocks / _BLOCKS_PER_BUCKET)))
        )
    )
    bucket_keys = ["source", "epoch", "shelf"]
    epoch_blocks = stage(epoch_blocks)
    bucket_start = _tokens_before(
        Window.partitionBy("source").orderBy("epoch", "shelf")
    ).alias("shelf_start")
    buckets = (
        epoch_blocks.groupBy(*bucket_keys)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(*bucket_keys, bucket_start)
    )
    start = F.col("shelf_start") + _tokens_before(
        Window.partitionBy(*bucket_keys).orderBy("turn", "block")
    )
    return (
        epoch_blocks.join(buckets, bucket_keys)
        .withColumn("start", start)
        .where("start < quota")
    )


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return apply_text_udf(
        lambda texts: pa.array(Words.split(texts, CASE_SENSITIVE_TABLE).counts),
        "long",
        text_col,
    )


def mix_sources(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_tokens``, source ``weight`` and ``position``.

    ``position`` ranges from 0 to 1, and ordering by it preserves the source weights throughout the mix. A source
    never exceeds its quota and falls short by less than one document. ``tokens`` gives each document's token count
    and defaults to the word count. Rows without tokens are never sampled, a null ``source`` is treated as its own
    source, and duplicate rows count separately. The result is deterministic for the same rows and seed, regardless
    of partitioning.
    """
    doc_hash = F.xxhash64(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(settings.seed)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col("source").alias("name")).alias("source")
    n_tokens = word_count() if tokens is None else tokens.cast("long")
    non_empty_docs = documents.withColumn("n_tokens", n_tokens).where("n_tokens > 0")
    join_key = unique_column_name(documents, "block")
    schedule_col = unique_column_name(documents, "block_use")

    with scratch(documents.sparkSession, "mixing") as stage:
        token_counts = stage(
            non_empty_docs.select(source, doc_hash.alias("draw"), "n_tokens")
        )
        quotas = stage(source_quotas(token_counts, settings))
        n_blocks = math.ceil(
            (quotas.agg(F.max("source_tokens")).first()[0] or 1) / settings.block_tokens
        )
        blocks = token_counts.groupBy(
            "source", F.pmod("draw", F.lit(n_blocks)).alias("block")
        )
        epoch_blocks = _schedule_blocks(
            blocks.agg(F.sum("n_tokens").alias("n_tokens")),
            quotas,
            n_blocks,
            settings.seed,
            stage,
        )
        packed = epoch_blocks.select(
            F.struct("source", "block"), F.struct("epoch", "start", "quota", "weight")
        )
        schedule = stage_to_parquet(packed.toDF(join_key, schedule_col), "mix-schedule")

    start = F.col(schedule_col)["start"] + F.col("position")
    quota = F.col(schedule_col)["quota"]
    return (
        non_empty_docs.withColumn(
            join_key, F.struct(source, F.pmod(doc_hash, F.lit(n_blocks)).alias("block"))
        )
        .withColumn(
            "position",
            _tokens_before(Window.partitionBy(join_key).orderBy(doc_hash, "n_tokens")),
        )
        .join(schedule, join_key)
        .where(start + F.col("n_tokens") <= quota)
        .withColumns(
            {
                "epoch": F.col(schedule_col)["epoch"],
                "weight": F.col(schedule_col)["weight"],
                "position": start / quota,
            }
        )
        .drop(join_key, schedule_col)
    )
