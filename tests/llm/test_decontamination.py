"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

import numpy as np
import pytest

from roadpulse.llm import decontamination
from roadpulse.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    mark_contamination,
)
from roadpulse.llm.tables import SCHEMAS
from tests.builders import frame
from tests.compare import column_values, physical_plan, collect_records
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, numbered, generate_words

QUESTION = generate_words(1, 40)
OTHER = generate_words(2, 13)
ITEMS = [
    {"item_id": item_id, "text": " ".join(text) if isinstance(text, list) else text}
    for item_id, text in [
        (2, QUESTION),
        (2, QUESTION),
        (10, QUESTION[20:] + OTHER),
        (3, "What is 6*7?"),
        (4, "Zanzibar"),
        (None, "nobody owns this"),
        (5, None),
        (6, "?!"),
    ]
]
TEXTS = [
    generate_words(3, 50) + QUESTION + generate_words(4, 50),
    ", ".join(QUESTION[5:18]).replace("a", "A"),
    QUESTION[:12] + ["break"] + QUESTION[12:24],
    OTHER + generate_words(5, 247),
    OTHER + generate_words(5, 248),
    "so WHAT... is 6 + 7, in zanzibar; what is 6",
    "7 nobody owns this",
    generate_words(6, 250_000) + QUESTION[:13],
    None,
    "",
]


def brute_force_overlap(text: str | None) -> dict:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(value))

    words = tokenize(text)
    hit_indices = set()
    item_ids = set()
    for item in ITEMS:
        item_words = tokenize(item["text"])
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_indices.update(range(start, start + ngram_size))
                item_ids.add(item["item_id"])
    return {
        "n_words": len(words),
        "n_hit": len(hit_indices),
        "spans": hit_indices,
        "item_ids": sorted(map(str, item_ids - {None})),
        "contaminated": bool(hit_indices) and 20 * len(hit_indices) >= len(words),
    }


def assert_matches_brute_force(
    spark, texts: list, settings: ContaminationSettings
) -> list[dict]:
    marked_df = mark_contamination(
        make_documents_df(spark, numbered(texts)),
        frame(spark, ITEMS, SCHEMAS["benchmark"]),
        settings,
    )
    overlaps = column_values(marked_df, "overlap", "doc_id")
    for overlap in overlaps:
        overlap["spans"] = {
            index
            for span in overlap["spans"]
            for index in range(span["start"], span["end"])
        }
    assert overlaps == [brute_force_overlap(row["text"]) for row in numbered(texts)]
    return overlaps


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 100], ids=["one broadcast", "several"]
)
def test_overlaps_match_brute_force(spark, broadcast_bytes):
    overlaps = assert_matches_brute_force(
        spark, TEXTS, ContaminationSettings(broadcast_bytes=broadcast_bytes)
    )
    assert overlaps[0]["item_ids"] == ["10", "2"]
    assert column_values(overlaps, "contaminated") == [
        True,
        True,
        False,
        True,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def update_weak_hash(states, hashes):
        states[:] = (states + hashes) % np.uint64(4)

    monkeypatch.setattr(decontamination, "absorb", update_weak_hash)
    assert_matches_brute_force(spark, TEXTS[:7], ContaminationSettings())


def test_removes_contaminated_documents_or_passages_and_preserves_other_columns(spark):
    rows = numbered(
        ["Intro.\n" + " ".join(QUESTION) + ".\nOutro!", QUESTION, "Clean  text", None]
    )
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[2], {"text": "Zanzibar"}])
    )
    benchmark_df = frame(spark, ITEMS, SCHEMAS["benchmark"])
    filtered_rows = collect_records(drop_contaminated(docs_df, benchmark_df), "doc_id")
    cleaned_rows = collect_records(
        decontamination.remove_benchmark_passages(docs_df, benchmark_df), "doc_id"
    )
    assert column_values(filtered_rows, "doc_id") == [2, 2, 3]
    assert column_values(cleaned_rows, "text") == [
        "Intro.\nOutro!",
        "Clean  text",
        "Clean  text",
        None,
    ]
    corpus.assert_conflicting_columns_preserved(filtered_rows + cleaned_rows)


def test_empty_benchmark_drops_nothing_and_scans_corpus_once_without_shuffle(spark):
    docs_df = frame(spark, numbered(TEXTS[:3]), SCHEMAS["documents"])
    filtered_df = drop_contaminated(docs_df, frame(spark, [], SCHEMAS["benchmark"]))
    plan_tree = physical_plan(filtered_df).split("\n\n")[0]
    assert (
        filtered_df.count() == 3
        and "Exchange" not in plan_tree
        and plan_tree.count("ArrowEvalPython") == 1
    )
