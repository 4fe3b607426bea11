"""Tests that token counts match the tokenizer and incremental rollups match a full recount."""

import base64
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.token_counts import Tokenizer, count_tokens
from roadpulse.llm.token_rollup import (
    KEYS,
    TokenRollup,
    deltas_between_snapshots,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
)
from roadpulse.operators.skew import BROADCAST_ROWS_SETTING
from tests.builders import frame
from tests.compare import assert_same_rows, column_values, collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    numbered,
    generate_words,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def tokenizer(spark, tmp_path) -> Tokenizer:
    """Build a tokenizer whose vocabulary holds every single byte and a few BPE merges."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"an",
        b"en",
        b" an",
        b"  ",
        b"\n\n",
    ]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return Tokenizer.load(spark, str(path))


def brute_force_token_counts(rows: list[dict]) -> list[dict]:
    doc_counts, token_counts = Counter(), Counter()
    for row in rows:
        key = tuple(row[name] for name in KEYS)
        doc_counts[key] += 1
        token_counts[key] += row["n_tokens"] or 0
    return [
        dict(zip(KEYS, key))
        | {"n_docs": doc_counts[key], "n_tokens": token_counts[key]}
        for key in doc_counts
    ]


def test_token_counts_match_tokenizer_on_full_texts(spark, tokenizer):
    texts = [
        None,
        "",
        "an an en",
        "<|endoftext|> é",
        "  an\n\n\n".join(generate_words(1, 80_000)),
        " " * 2_000_000,
    ]
    actual = collect_records(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, numbered(texts))),
            tokenizer,
        ),
        "doc_id",
    )
    long_text_tokens = len(tokenizer.encoding.value.encode_ordinary(texts[4]))
    assert column_values(actual, "n_tokens") == [
        0,
        0,
        4,
        15,
        long_text_tokens,
        1_000_000,
    ]
    assert actual[0]["tokenizer"].startswith("tiny@")
    assert_conflicting_columns_preserved(actual)


def test_inserts_deletes_and_updates_commit_idempotently_and_match_recount(
    spark, tmp_path
):
    rng = random.Random(2)
    current_rows = []
    expected_by_batch = []

    def generate_rows(count: int) -> list[dict]:
        choices = {
            "source": ["a", "b", None],
            "lang": ["en", None],
            "tokenizer": "12",
            "n_tokens": [None, 0, 5, 70],
        }
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    for batch_id, (n_inserts, n_deletes, n_updates) in enumerate(
        [(40, 0, 0), (5, 20, 10), (0, 0, 0), (0, 25, 0)]
    ):
        deleted, before, after, inserted = (
            current_rows[:n_deletes],
            current_rows[n_deletes : n_deletes + n_updates],
            generate_rows(n_updates),
            generate_rows(n_inserts),
        )
        current_rows = current_rows[n_deletes + n_updates :] + after + inserted
        deleted, before, after, inserted = (
            frame(spark, rows, COUNTS_SCHEMA)
            for rows in (deleted, before, after, inserted)
        )
        deltas_df = (
            deltas_for_inserts(inserted)
            .union(deltas_for_deletes(deleted))
            .union(deltas_for_updates(before, after))
        )
        rollup = TokenRollup(spark, str(tmp_path))
        assert [
            rollup.commit(deltas_df, commit_id) for commit_id in (batch_id, batch_id, 0)
        ] == [True, False, False]
        expected_by_batch.append(brute_force_token_counts(current_rows))
        assert_same_rows(rollup.totals(), expected_by_batch[-1])
    assert_same_rows(rollup.totals(as_of=1), expected_by_batch[1])


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_snapshot_deltas_include_only_changed_rows(
    spark, tmp_path, configure, tokenizer, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    old_rows = [
        row | {"source": "a"}
        for row in numbered([None, "an", "en en", "gone", "twice", *["same"] * 30])
    ]
    updated_rows = [
        old_rows[0] | {"text": ""},
        old_rows[1] | {"source": None, "lang": "a"},
        old_rows[2] | {"text": "en " * 100_000},
    ]
    new_rows = [*updated_rows, *old_rows[4:], old_rows[4], {"text": "without an id"}]
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    delta_counts = []
    snapshots = [
        with_conflicting_columns(make_documents_df(spark, rows))
        for rows in ([], old_rows, new_rows, new_rows, [])
    ]
    for batch_id, (before_df, after_df) in enumerate(zip(snapshots, snapshots[1:])):
        deltas_df = deltas_between_snapshots(before_df, after_df, tokenizer)
        rollup.commit(deltas_df, batch_id)
        delta_counts.append(deltas_df.count())
        assert_same_rows(
            rollup.totals(),
            brute_force_token_counts(
                collect_records(count_tokens(after_df, tokenizer))
            ),
        )
    assert delta_counts == [len(old_rows), 11, 0, len(new_rows)]


def test_failed_over_deleting_and_out_of_order_batches_leave_totals_unchanged(
    spark, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = [{"source": "a", "lang": "en", "tokenizer": "1", "n_tokens": 3}]
    counts_df = frame(spark, rows, COUNTS_SCHEMA)
    rollup.commit(deltas_for_inserts(counts_df), 5)
    with pytest.raises(Exception, match="deliberate failure"):
        rollup.commit(
            deltas_for_inserts(
                counts_df.withColumn("n_tokens", F.raise_error("deliberate failure"))
            ),
            6,
        )
    with pytest.raises(ValueError, match="never inserted"):
        rollup.commit(deltas_for_deletes(counts_df.union(counts_df)), 6)
    with pytest.raises(ValueError, match="comes after"):
        rollup.commit(deltas_for_inserts(counts_df), 4)
    assert rollup.commit(deltas_for_inserts(counts_df), 6)
    assert_same_rows(rollup.totals(), brute_force_token_counts(rows * 2))
