"""Count tokens per document with a byte-level BPE vocabulary."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.words import apply_text_udf, text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 17
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE encoding broadcast to the executors. ``version`` changes whenever token counts could change."""

    version: str
    encoding: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file on the driver, by default from ``$TOKENIZER_DIR``, and broadcast it."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        content = vocab_path.read_bytes()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        version = f"{vocab_path.stem}@{hashlib.sha256(content + pattern.encode()).hexdigest()[:8]}"
        encoding = tiktoken.Encoding(
            version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(version, spark.sparkContext.broadcast(encoding))


def _split_segments(text: str) -> Iterator[str]:
    """Split text into bounded-length segments, at word boundaries where possible to avoid splitting tokens."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + SEGMENT_CHARS)
        end = match.end() if match else start + SEGMENT_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the ``tokenizer`` version and ``n_tokens`` for each row's full text. Null or empty text has 0 tokens.

    Special tokens are treated as ordinary text. Runs of more than ``SEGMENT_CHARS`` characters without a word
    boundary are tokenized in segments of that length.
    """
    encoding = tokenizer.encoding

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encode = encoding.value.encode_ordinary
        segmented_texts = (
            _split_segments(text.decode(errors="replace")) for text in text_bytes(texts)
        )
        return pa.array(
            [sum(map(len, map(encode, segments))) for segments in segmented_texts],
            pa.int64(),
        )

    n_tokens = apply_text_udf(count_batch_tokens, "long", "text")
    return documents.withColumns(
        {"tokenizer": F.lit(tokenizer.version), "n_tokens": n_tokens}
    )
