"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's counts, a delete subtracts them, and an update does both.
The cost of a batch therefore depends on the size of its deltas and the totals, not on the size of the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.llm.token_counts import Tokenizer, count_tokens
from roadpulse.operators.skew import broadcast_if_small
from roadpulse.sources import files
from roadpulse.sources.tables import create_small_df
from roadpulse.workspace import stage_to_parquet

KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_BATCH_PREFIX = "batch-"


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    keys = (F.col(key).cast("string") for key in KEYS)
    n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    return counts.select(
        *keys,
        F.lit(sign).cast("long").alias("n_docs"),
        (sign * n_tokens).alias("n_tokens"),
    )


def deltas_for_inserts(counts: DataFrame) -> DataFrame:
    """Return one delta per inserted document, given its ``KEYS`` and ``n_tokens``. Null counts are treated as 0."""
    return _signed_deltas(counts, 1)


def deltas_for_deletes(counts: DataFrame) -> DataFrame:
    """Return deltas for deleted documents. ``counts`` must match the previously committed values."""
    return _signed_deltas(counts, -1)


def deltas_for_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose count, source, language or tokenizer changed since they were committed."""
    return deltas_for_deletes(before).unionByName(deltas_for_inserts(after))


def deltas_between_snapshots(
    before: DataFrame, after: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the deltas between two document snapshots, tokenizing only the changed rows.

    ``before`` must have been committed with the same tokenizer. Rows are compared by a digest of id, source,
    language and text. A different number of duplicates also counts as a change, and null is distinct from empty.
    """
    content_cols = ("doc_id", "source", "lang", "text")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content_cols)), 256)).alias("digest")
    before, after = (df.select(digest, *content_cols) for df in (before, after))
    signed_digests = before.select("digest", F.lit(-1).alias("sign")).union(
        after.select("digest", F.lit(1))
    )
    net_counts = signed_digests.groupBy("digest").agg(F.sum("sign").alias("balance"))
    changed_digests = broadcast_if_small(
        stage_to_parquet(
            net_counts.where("balance != 0").select("digest"), "changed-documents"
        )
    )
    return deltas_for_updates(
        *(
            count_tokens(df.join(changed_digests, "digest", "left_semi"), tokenizer)
            for df in (before, after)
        )
    )


@dataclass(frozen=True)
class TokenRollup:
    """A single-writer store of the totals after each batch. A null source or language forms its own group."""

    spark: SparkSession
    folder: str

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = files.list_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per key after batch ``as_of`` (default: latest), omitting empty groups."""
        committed_ids = [
            batch_id
            for batch_id in self.batches()
            if as_of is None or batch_id <= as_of
        ]
        if not committed_ids:
            return create_small_df(self.spark, [], StructType.fromDDL(_TOTALS_SCHEMA))
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            self._path(committed_ids[-1])
        )

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch idempotently and return whether its id was new. Compatible with ``foreachBatch``.

        Totals are committed with a single rename, so a failed attempt leaves no partial output and is safe to retry.
        Batch ids must increase. A batch that deletes more than was inserted is rejected in full.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed_ids[-1]}")
        updated_totals = (
            self.totals()
            .unionByName(deltas)
            .groupBy(*KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_docs != 0 OR n_tokens != 0")
        )
        with files.temporary_folder(self.spark, self.folder, "attempt") as temp_dir:
            updated_totals.write.parquet(path := f"{temp_dir}/totals")
            if (
                invalid_row := self.spark.read.schema(_TOTALS_SCHEMA)
                .parquet(path)
                .where("n_docs <= 0 OR n_tokens < 0")
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} deletes what was never inserted: {invalid_row.asDict()}"
                )
            files.move(self.spark, path, self._path(batch_id))
        return True
