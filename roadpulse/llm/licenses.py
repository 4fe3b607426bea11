"""Detect license notices anywhere in a document, using only built-in Spark functions.

Texts are split into shingle windows with 50% overlap, and notices into chunks (``piece``) short enough to always
fit inside one window. A text that contains a given fraction of a notice contains at least that fraction of one
of its chunks, which gives a lower bound on the Jaccard similarity between that chunk and a window. Based on this
bound, each chunk gets the longest MinHash bands that still collide with high probability (Zhu et al., VLDB 2016).
Candidate notices are then verified by computing their exact containment in the text's shingles.

Equal MinHash values under a permutation imply the same shingle hash. A window that shares no hash with any
notice therefore cannot collide, so it is filtered out before its signature is computed.
"""

import math
import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.banding import bands_needed
from roadpulse.llm.license_notices import NOTICES
from roadpulse.operators.skew import broadcast_if_small, fits_broadcast
from roadpulse.workspace import stage_to_parquet

_BITMAP_LONGS = 1 << 14


@dataclass(frozen=True)
class LicenseSettings:
    """Matching threshold and LSH parameters for license detection.

    A text matches a notice if it contains at least the fraction ``containment`` of the notice's
    ``shingle_words``-word shingles. LSH bands have at most ``max_band_rows`` rows, and the false negative
    probability is below ``miss``. Each window holds ``2 * stride`` shingles.
    """

    shingle_words: int = 3
    containment: float = 0.8
    miss: float = 1e-5
    stride: int = 6
    max_band_rows: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.stride, self.max_band_rows) < 1:
            raise ValueError("shingle_words, stride and max_band_rows must be positive")
        if not (0 < self.containment <= 1 and 0 < self.miss < 1):
            raise ValueError("containment and miss must lie between 0 and 1")

    @property
    def window(self) -> int:
        return 2 * self.stride

    @property
    def piece(self) -> int:
        """The maximum chunk size, in shingles, that fits inside one window at any offset."""
        return self.stride + 1

    @property
    def share(self) -> Fraction:
        return Fraction(self.containment).limit_denominator(10**6)

    def least_similarity(self, chunk_size: int) -> float:
        """Return the minimum Jaccard similarity between a chunk and a window that meets the containment threshold."""
        min_overlap = math.ceil(self.share * chunk_size)
        return min_overlap / (self.window + chunk_size - min_overlap)

    def banding(self, chunk_size: int) -> tuple[int, int]:
        """Return (rows per band, bands), maximising rows within the band count of the worst-case chunk size."""
        max_bands = max(
            bands_needed(self.least_similarity(size + 1), self.miss)
            for size in range(self.piece)
        )
        similarity = self.least_similarity(chunk_size)
        choices = (
            (rows, bands_needed(similarity**rows, self.miss))
            for rows in range(1, self.max_band_rows + 1)
        )
        return max(choice for choice in choices if choice[1] <= max_bands)

    def multipliers(self, row: int, n_bands: int) -> Column:
        """Return one odd multiplier per band. Each defines a permutation of the 32-bit integers."""
        rng = random.Random(f"{self.seed}/{row}")
        return F.expr(
            f"array({', '.join(f'{rng.getrandbits(32) | 1}L' for _ in range(n_bands))})"
        )


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in notices as a DataFrame with ``license`` and ``text`` columns."""
    notices = (
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in NOTICES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*notices)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _array_from_range(count: Column, func) -> Column:
    """Build an array of ``func(i)`` for ``i`` in ``range(count)``, or null if ``count`` is not positive."""
    return F.when(
        count > 0, F.transform(F.sequence(F.lit(0), count.cast("int") - 1), func)
    )


def _map_shingles(width: int, func) -> Column:
    """Apply ``func`` to the words of each shingle, in order. Requires a ``words`` column."""
    words = F.col("words")
    return _array_from_range(
        F.size(words) - width + 1,
        lambda start: func(*(words[start + i] for i in range(width))),
    )


def _shingle_hashes(width: int) -> Column:
    """Hash each shingle to 31 bits, so that its product with a multiplier cannot overflow a long."""
    return _map_shingles(
        width, lambda *words: F.shiftrightunsigned(F.xxhash64(*words), 33)
    )


def _shingles(width: int) -> Column:
    return _map_shingles(width, lambda *words: F.concat_ws(" ", *words))


def _min_hash(hash_cols: list[Column], multiplier: Column) -> Column:
    return F.least(
        *((hash_col * multiplier).bitwiseAND(0xFFFFFFFF) for hash_col in hash_cols)
    )


def _to_padded_columns(run: str, length: int) -> list[Column]:
    """Expand an array into ``length`` columns, padding with its first element.

    Spark compiles expressions over separate columns into a tight loop.
    """
    return [F.coalesce(F.get(run, i), F.get(run, 0), F.lit(0)) for i in range(length)]


def _bucket(hash_cols: list[Column]) -> Column:
    return F.shiftleft(F.col("band").cast("long"), 32).bitwiseOR(
        _min_hash(hash_cols, F.col("multiplier"))
    )


def _index(notices: DataFrame, settings: LicenseSettings) -> DataFrame:
    """Build the LSH index, with one row per notice chunk and band.

    ``bucket`` encodes the band's first MinHash value; its remaining multipliers and values are separate columns.
    Unused band rows get the multiplier 0, so they always match.
    """
    row_counts, band_counts = zip(
        *(settings.banding(size + 1) for size in range(settings.piece))
    )
    n_shingles = F.size("points")
    n_chunks = F.ceil(n_shingles / settings.piece)

    def get_chunk(i: Column) -> Column:
        start, end = (
            F.floor(boundary * n_shingles / n_chunks).cast("int")
            for boundary in (i, i + 1)
        )
        return F.array_distinct(F.slice("points", start + 1, end - start))

    chunk_bands = (
        notices.select(
            "notice", _shingle_hashes(settings.shingle_words).alias("points")
        )
        .select(
            "notice", F.explode(_array_from_range(n_chunks, get_chunk)).alias("piece")
        )
        .select(
            "*",
            F.posexplode(settings.multipliers(0, max(band_counts))).alias(
                "band", "multiplier"
            ),
        )
        .where(F.col("band") < F.element_at(F.lit(list(band_counts)), F.size("piece")))
    )
    hash_cols = _to_padded_columns("piece", settings.piece)
    extra_cols = []
    for row in range(1, settings.max_band_rows):
        is_used = F.element_at(F.lit(list(row_counts)), F.size("piece")) > row
        multiplier = F.when(
            is_used, settings.multipliers(row, max(band_counts))[F.col("band")]
        ).otherwise(0)
        extra_cols += [
            multiplier.alias(f"multiplier_{row}"),
            _min_hash(hash_cols, multiplier).alias(f"value_{row}"),
        ]
    return chunk_bands.select(
        "notice",
        F.col("band").alias("piece_band"),
        _bucket(hash_cols).alias("bucket"),
        *extra_cols,
    )


def _bitmap_position(shingle_hash: Column) -> tuple[Column, Column]:
    """Return the array index and bit offset of a shingle hash in the bitmap."""
    return F.shiftright(shingle_hash, 6).bitwiseAND(_BITMAP_LONGS - 1).cast(
        "int"
    ), shingle_hash.bitwiseAND(63).cast("int")


def _build_bitmap(notices: DataFrame, width: int) -> Column:
    """Build a fixed-size bitmap literal with a bit set for every shingle hash in the notices."""
    slot, bit = _bitmap_position(F.col("point"))
    hashes = notices.select(F.explode(_shingle_hashes(width)).alias("point"))
    slot_masks = dict(
        hashes.groupBy(slot)
        .agg(F.bit_or(F.call_function("shiftleft", F.expr("1L"), bit)))
        .collect()
    )
    # Spark constant-folds this into one literal; passing a list would cost one JVM call per element.
    return F.split(
        F.lit(",".join(str(slot_masks.get(i, 0)) for i in range(_BITMAP_LONGS))), ","
    ).cast("array<long>")


def _is_set(bitmap: Column, shingle_hash: Column) -> Column:
    slot, bit = _bitmap_position(shingle_hash)
    return F.getbit(bitmap[slot], bit) == 1


def _find_candidates(
    texts: DataFrame,
    index: DataFrame,
    bitmap: Column,
    n_bands: int,
    settings: LicenseSettings,
) -> DataFrame:
    """Return the distinct (``row``, ``notice``) pairs where a window and a chunk match on an entire band."""
    n_windows = F.greatest(
        F.ceil(F.size("points") / settings.stride) - 1,
        F.least(F.size("points"), F.lit(1)),
    )
    windows = _array_from_range(
        n_windows, lambda i: F.slice("points", i * settings.stride + 1, settings.window)
    )
    hash_col_names = [f"point_{i}" for i in range(settings.window)]
    hash_cols = [F.col(name) for name in hash_col_names]
    # The join key is the band's first MinHash value; the remaining values are only computed when it matches.
    join_conditions = [_bucket(hash_cols) == F.col("bucket")] + [
        _min_hash(hash_cols, F.col(f"multiplier_{row}")) == F.col(f"value_{row}")
        for row in range(1, settings.max_band_rows)
    ]
    return (
        texts.where(F.col("text").isNotNull())
        .select("row", _words(F.col("text")).alias("words"))
        .select("row", _shingle_hashes(settings.shingle_words).alias("points"))
        .select("row", F.explode(windows).alias("window"))
        .where(F.exists("window", lambda shingle_hash: _is_set(bitmap, shingle_hash)))
        .select("row", *_to_padded_columns("window", settings.window))
        .toDF("row", *hash_col_names)
        .select(
            "*",
            F.posexplode(settings.multipliers(0, n_bands)).alias("band", "multiplier"),
        )
        .join(index, join_conditions)
        .select("row", "notice")
        .distinct()
    )


def scan_licenses(
    documents: DataFrame,
    notices: DataFrame | None = None,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return each document's ``doc_id``, best-matching ``license``, its ``containment`` and all matched ``licenses``.

    ``notices`` has ``license`` and ``text`` columns and defaults to the built-in notices. Words are
    case-insensitive sequences of letters and digits. Matches are ranked by highest containment, then longest
    notice, then license name. If nothing matches, as with null or empty text, ``license`` and ``containment`` are
    null and ``licenses`` is empty. Notices with a null field or fewer words than a shingle never match. Rows with
    the same ID and text are deduplicated, and rows with a null ID are still scanned.
    """
    spark = documents.sparkSession
    width = settings.shingle_words
    notices = (
        (standard_notices(spark) if notices is None else notices)
        .select("license", "text")
        .dropna()
        .distinct()
    )
    notices = notices.select(
        F.xxhash64("text").alias("notice"),
        "license",
        _words(F.col("text")).alias("words"),
    )
    index = stage_to_parquet(_index(notices, settings), "license-index")
    n_bands = (index.agg(F.max("piece_band")).first()[0] or 0) + 1
    bitmap = _build_bitmap(notices, width)
    notices = notices.select(
        "notice", "license", F.array_distinct(_shingles(width)).alias("wording")
    )
    if fits_broadcast(index):
        index = F.broadcast(index)
        notices = F.broadcast(notices)

    texts = documents.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row")
    )
    candidates = stage_to_parquet(
        _find_candidates(texts, index, bitmap, n_bands, settings), "license-candidates"
    )
    overlap = F.size(F.array_intersect("shingles", "wording"))
    notice_size = F.size("wording")
    is_match = (
        overlap.cast("long") * settings.share.denominator
        >= notice_size.cast("long") * settings.share.numerator
    )
    sort_key = F.struct(
        (-overlap / notice_size).alias("lack"),
        (-notice_size).alias("brevity"),
        "license",
    )
    best_match = F.get("found", 0)
    return (
        texts.join(broadcast_if_small(candidates), "row", "left")
        .withColumn("words", F.when(F.col("notice").isNotNull(), _words(F.col("text"))))
        .select(
            "doc_id",
            "row",
            F.coalesce("notice", "row").alias("notice"),
            _shingles(width).alias("shingles"),
        )
        .join(notices, "notice", "left")
        .select(
            "doc_id",
            "row",
            F.when(F.col("shingles").isNotNull() & is_match, sort_key).alias("found"),
        )
        .groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_set("found")).alias("found"))
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            (-best_match["lack"]).alias("containment"),
            F.array_distinct(F.col("found")["license"]).alias("licenses"),
        )
    )
