"""Allow or block pages by URL, with a broadcast trie over reversed host labels and path segments.

Pages are not shuffled. A rule list that exceeds the broadcast limit is sharded into several tries. Each shard
takes one pass over the distinct (host, path) pairs, and the best match is carried forward between passes.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shards import split_into_shards
from roadpulse.llm.tables import unique_column_name
from roadpulse.workspace import stage_to_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# A trie uses tens of bytes of memory per byte of rule text.
BROADCAST_BYTES = 4 << 20

# Matches compare by precedence: the longer rule, then the longer host, then block before allow.
_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
Match = tuple[int, int, str, str]
# A trie node is a dict keyed by host label or path segment. These sentinel keys can't collide with those:
# they hold a host's path trie and a directory's rules, keyed by the required prefix of the next segment.
_PATHS, _RULES = ".", "/"


def _ascii_lower(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, letters.upper(), letters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or two empty strings if it is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie from (verdict, host, path) rules."""
    root = {}
    for verdict, host, path in rules:
        *directories, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *directories, _RULES):
            node = node.setdefault(key, {})
        match = (len(host + path), len(host), verdict, host + path)
        node[prefix] = max(match, node.get(prefix, match))
    return root


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node


def best_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the matching rule with the highest precedence, or None if no rule matches."""
    segments = path.split("/")
    matches = (
        path_node[_RULES][segment[:length]]
        for host_node in _walk_trie(trie, reversed(host.split(".")))
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS, {}), segments), segments
        )
        if _RULES in path_node
        for length in _candidate_prefix_lengths(path_node[_RULES], segment)
        if segment[:length] in path_node[_RULES]
    )
    return max(matches, default=None)


def _candidate_prefix_lengths(prefixes: dict, segment: str) -> Iterable[int]:
    return (
        map(len, prefixes) if len(prefixes) <= len(segment) else range(len(segment) + 1)
    )


def _broadcast_trie(rules: DataFrame) -> Broadcast:
    return rules.sparkSession.sparkContext.broadcast(build_trie(rules.collect()))


def _lookup_rule(trie: Broadcast) -> Column:
    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            best_match(trie.value, host, path)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        fields = {
            "length": pa.int32(),
            "host_length": pa.int32(),
            "verdict": pa.string(),
            "rule": pa.string(),
        }
        return pa.array(matches, pa.struct(fields))

    return F.arrow_udf(match_batch, _MATCH_TYPE).asNondeterministic()("host", "path")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` (null if none matches) and ``verdict``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the longer host,
    then block. If no rule matches, as for a null URL or one without ``://``, the verdict is ``default``. A port or
    username counts as part of the host. A null rule path is treated as empty, and rules with no host or verdict
    are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    valid_rules = rules.select(
        F.lower("verdict").alias("verdict"),
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    *shards, last_shard = split_into_shards(
        valid_rules, F.octet_length(F.concat(*valid_rules.columns)), broadcast_bytes
    )

    parsed_df = pages.withColumns(
        dict(zip(("host", "path"), host_and_path(F.col("url"))))
    )
    best_col = unique_column_name(pages, "best_match")
    match_col = unique_column_name(pages, "own_match")

    def update_best_match(df: DataFrame, trie: Broadcast) -> DataFrame:
        return (
            df.withColumn(match_col, _lookup_rule(trie))
            .withColumn(best_col, F.greatest(best_col, match_col))
            .drop(match_col)
        )

    df = parsed_df.withColumn(best_col, F.lit(None).cast(_MATCH_TYPE))
    if shards:
        best_matches_df = df.select("host", "path", best_col).distinct()
        for trie in map(_broadcast_trie, shards):
            best_matches_df = stage_to_parquet(
                update_best_match(best_matches_df, trie), "url-matches"
            )
            trie.destroy()
        df = parsed_df.join(
            best_matches_df.dropna(subset=best_col), ["host", "path"], "left"
        )
    verdict = F.coalesce(F.col(best_col)["verdict"], F.lit(default))
    result_df = update_best_match(df, _broadcast_trie(last_shard))
    return result_df.withColumns(
        {"rule": F.col(best_col)["rule"], "verdict": verdict}
    ).drop(best_col)
