"""Tests for license detection, checked against a brute-force comparison of every notice and text."""

import re

import pytest

from roadpulse.llm import licenses
from roadpulse.llm.license_notices import NOTICES
from roadpulse.llm.licenses import LicenseSettings, scan_licenses
from roadpulse.operators.skew import BROADCAST_ROWS_SETTING
from tests.builders import frame
from tests.compare import column_values, physical_plan, collect_records
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    numbered,
    generate_words,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_licenses(row: dict, notices) -> dict:
    doc_shingles = shingles(row["text"])
    candidates = [
        (
            len(doc_shingles & shingles(text)) / len(shingles(text)),
            len(shingles(text)),
            name,
        )
        for name, text in notices
    ]
    matches = sorted(
        (-containment, -size, name)
        for containment, size, name in candidates
        if containment >= 0.8
    )
    best_match = (
        {"license": matches[0][2], "containment": -matches[0][0]}
        if matches
        else {"license": None, "containment": None}
    )
    return {
        "doc_id": row["doc_id"],
        **best_match,
        "licenses": list(dict.fromkeys(name for *_, name in matches)),
    }


@pytest.mark.parametrize(
    "bitmap_longs", [licenses._BITMAP_LONGS, 1], ids=["sparse bitmap", "full bitmap"]
)
def test_scan_matches_brute_force_for_exact_and_edited_notices_at_every_offset(
    spark, monkeypatch, bitmap_longs
):
    monkeypatch.setattr(licenses, "_BITMAP_LONGS", bitmap_longs)
    texts = []
    for index, (_, notice) in enumerate(NOTICES):
        words = notice.split()
        for offset in range(7):
            texts.append(
                generate_words(offset, 12 + offset)
                + [notice.upper()]
                + generate_words(index, 3 * offset)
            )
            texts.append(
                generate_words(index, offset)
                + replace_random_words(words, 1 + offset % 2, offset)
                + generate_words(offset, 20)
            )
        texts.append(
            words[: len(words) // 2] + ["indeed", "quite"] + words[len(words) // 2 :]
        )
    rows = numbered(texts)
    expected = [brute_force_licenses(row, NOTICES) for row in rows]
    assert {
        containment and containment < 1
        for containment in column_values(expected, "containment")
    } == {None, False, True}
    assert (
        collect_records(scan_licenses(make_documents_df(spark, rows)), "doc_id")
        == expected
    )


def test_scan_handles_edge_cases_without_python_udfs(spark):
    long_text = generate_words(1, 100_000) + [
        "Licensed under CC BY-NC 4.0.\n// All\n// rights\n// reserved"
    ]
    rows = numbered(
        [None, "", "all rights", "Released under the MIT License.", long_text]
    )
    actual_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, [*rows, rows[3], {"text": "CC0 1.0 Universal"}])
        )
    )
    expected = [
        ["CC0-1.0"],
        [],
        [],
        [],
        ["MIT"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
    ]
    assert column_values(actual_df, "licenses", "doc_id") == expected
    assert not re.search("Python|Pandas|InArrow", physical_plan(actual_df))


def test_custom_notices_work_without_broadcast(spark, configure):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    valid_notices = [("B", "for staff eyes only"), ("A", "for staff eyes only")]
    invalid_notices = [
        ("short", "two words"),
        ("null", None),
        (None, "keep this text secret"),
    ]
    notices_df = frame(
        spark,
        [
            {"license": name, "text": text}
            for name, text in valid_notices + invalid_notices
        ],
        "license string, text string",
    )
    rows = numbered(
        ["For staff eyes only!", "two words", "keep this text secret", None]
    )
    actual_df = scan_licenses(make_documents_df(spark, rows), notices_df)
    assert collect_records(actual_df, "doc_id") == [
        brute_force_licenses(row, valid_notices) for row in rows
    ]
    assert (
        column_values(
            scan_licenses(make_documents_df(spark, rows), notices_df.limit(0)),
            "licenses",
        )
        == [[]] * 4
    )


@pytest.mark.parametrize(
    "settings",
    [LicenseSettings(), LicenseSettings(containment=0.5, miss=1e-3, stride=10)],
)
def test_lsh_banding_meets_false_negative_bound_for_every_chunk_size(settings):
    for chunk_size in range(1, settings.piece + 1):
        rows_per_band, n_bands = settings.banding(chunk_size)
        assert (
            1 - settings.least_similarity(chunk_size) ** rows_per_band
        ) ** n_bands <= settings.miss
    assert settings.banding(settings.piece)[0] > 1
