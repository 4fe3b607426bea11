"""Tests for substring deduplication, checked against a brute-force sliding-window scan."""

import random

import pytest

from roadpulse.llm.substrings import RepeatSettings, mark_repeats, remove_repeats
from tests.compare import collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    numbered,
    generate_words,
    split,
    with_conflicting_columns,
)


def brute_force_deduplicate_words(
    rows: list[dict], window_size: int
) -> list[list[str]]:
    seen, result = set(), []
    for words in (split(row["text"]) for row in rows):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        result.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[dict], settings: RepeatSettings = RepeatSettings()
) -> list[int]:
    actual = [
        row["repeats"]
        for row in collect_records(
            mark_repeats(make_documents_df(spark, rows[::-1]), settings), "doc_id"
        )
    ]
    assert [
        split(repeats["text"]) for repeats in actual
    ] == brute_force_deduplicate_words(rows, settings.window)
    for row, repeats in zip(rows, actual):
        assert (
            repeats["n_words"]
            == len(split(row["text"]))
            == repeats["n_removed"] + len(split(repeats["text"]))
        )
        assert repeats["n_removed"] == sum(
            span["end"] - span["start"] for span in repeats["spans"]
        )
    return [repeats["n_removed"] for repeats in actual]


def test_detects_full_window_at_every_alignment_and_ignores_shorter_passages(spark):
    texts = []
    for case in range(2 * 13 * 13):
        passage = generate_words(case, 20 - case % 2)
        for copy, offset in enumerate(divmod(case // 2, 13)):
            texts.append(
                [f"before{case}.{copy}.{index}" for index in range(offset)]
                + passage
                + [f"end{copy}"] * copy
            )
    assert assert_matches_brute_force(spark, numbered(texts)) == [0, 20, 0, 0] * 13 * 13


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(), RepeatSettings(9, 7, (0, 1, 3)), RepeatSettings(12, 1, (0,))],
)
def test_overlapping_and_periodic_repeats_match_brute_force(spark, settings):
    rng = random.Random(1)
    source_words = generate_words(1, 300)
    excerpts = [
        source_words[start : start + rng.randint(5, 45)]
        for start in rng.choices(range(300), k=120)
    ]
    texts = [sum(rng.sample(excerpts, 3), []) for _ in range(30)]
    texts += [
        rng.choices("ab", weights=(5, 1), k=rng.randint(0, 200)) for _ in range(20)
    ]
    assert any(assert_matches_brute_force(spark, numbered(texts), settings))


def test_edge_cases_match_brute_force(spark):
    long_text = generate_words(2, 250_000)
    passage = generate_words(3, 25)
    texts = [
        None,
        "",
        " \n\t",
        ["ha"] * 21,
        long_text,
        long_text[-30:],
        passage,
        "\r\n".join(passage),
        " ".join(passage).upper(),
    ]
    assert assert_matches_brute_force(spark, numbered(texts)) == [
        0,
        0,
        0,
        20,
        0,
        30,
        0,
        25,
        0,
    ]


def test_deduplication_preserves_whitespace_other_columns_repeated_rows_and_null_ids(
    spark,
):
    passage = " ".join(generate_words(4, 30))
    rows = numbered([passage, f"Title\n\n{passage}  The\tend.\n", passage, None])
    rows += [rows[0], {"text": passage}]
    deduplicated_rows = collect_records(
        remove_repeats(with_conflicting_columns(make_documents_df(spark, rows))),
        "doc_id",
    )
    expected = [
        (None, passage),
        (0, passage),
        (0, passage),
        (1, "Title\n\nThe\tend.\n"),
        (3, None),
    ]
    assert [
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ] == expected and deduplicated_rows[3]["n_chars"] == 16
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_table_gives_empty_result(spark):
    assert collect_records(remove_repeats(make_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    "arguments", [(20, 13, (0, 1, 2, 3)), (5, 7, (0, 1, 3)), (20, 7, (0, 1, 10))]
)
def test_rejects_settings_that_could_miss_repeats(arguments):
    with pytest.raises(ValueError):
        RepeatSettings(*arguments)
