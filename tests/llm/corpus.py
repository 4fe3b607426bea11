"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.llm.tables import SCHEMAS
from tests.builders import to_arrow_table, frame

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "repeats overlap marks marked_id lone first findings row_digest statistics sketch fingerprint bucket component_id "
    "kept count shingles words points row notice label draw block block_use best_match own_match id _rank"
).split()
# Synthetic placeholders for toxic words.
INSULTS = ("grumblefritz", "vorpwhizzle", "dratchbog")


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words, varied enough that long passages do not repeat by chance."""
    rng = random.Random(seed)
    syllables = "an en in on ta re mi so lu ka ée ñu ße".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy with `n_edits` randomly chosen words replaced by new ones."""
    edit_indices = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"edit{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def numbered(texts: Iterable[str | list[str] | None]) -> list[dict]:
    """Build document rows with sequential IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(joined_texts)
    ]


def make_labelled_corpus(size: int = 300) -> tuple[list[dict], list[dict]]:
    """Build documents and labels. Every fifth document is toxic and every seventh is low-quality menu text."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(size):
        words = generate_words(doc_id, rng.randint(30, 120)) + rng.choices(
            INSULTS, k=2 * (doc_id % 5 == 0)
        )
        texts.append((" " if doc_id % 7 else " | ").join(rng.sample(words, len(words))))
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(doc_id % 7 > 0),
                "toxic": int(doc_id % 5 == 0),
            }
        )
    return numbered(texts), labels


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with the given number of partitions."""
    return frame(spark, rows, SCHEMAS["documents"]).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def write_corpus(corpus_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_corpus(corpus_dir: str) -> dict[str, pa.Table]:
    return {
        name: pq.read_table(Path(corpus_dir, f"{name}.parquet")) for name in SCHEMAS
    }
