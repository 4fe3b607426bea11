"""Run a named corpus query: ``python -m roadpulse.llm <query> <data folder> [--output <path>]``."""

import argparse
from collections.abc import Sequence

from roadpulse.llm import plans
from roadpulse.session import build_session
from roadpulse.sources.tables import write_table

QUERIES = (
    plans.document_licenses,
    plans.repeated_passages,
    plans.benchmark_overlap,
    plans.url_verdicts,
    plans.quality_scores,
    plans.near_duplicate_groups,
    plans.toxicity_scores,
    plans.nearest_embeddings,
    plans.token_totals,
    plans.training_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result or show its first rows."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="roadpulse.llm", description="Prepare training corpora on Spark."
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    args = parser.parse_args(argv)
    result_df = queries[args.query](
        build_session(f"roadpulse {args.query}"), args.data_dir
    )
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
