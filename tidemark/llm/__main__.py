"""Command-line entry point: ``python -m tidemark.llm <input> <output> <query>``."""

import argparse
from collections.abc import Sequence

from tidemark.llm import queries
from tidemark.runtime import start_session
from tidemark.sources.parquet import write_and_count

_QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.languages,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.benchmark_leaks,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.looping_texts,
        queries.collocations,
        queries.source_mix,
        queries.token_digests,
        queries.packed_pieces,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a ready-made corpus query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tidemark.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in _QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument(
        "output", help="folder in which the result gets the query's name"
    )
    parser.add_argument(
        "query", choices=list(_QUERIES), metavar="query", help="one of those below"
    )
    args = parser.parse_args(arguments)
    result_df = _QUERIES[args.query](start_session(), args.input)
    print(f"{args.query}: {write_and_count(result_df, args.output, args.query)} rows")


if __name__ == "__main__":
    main()
