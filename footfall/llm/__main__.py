"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import command_line_session

_QUERIES = (
    queries.near_duplicates,
    queries.warc_round_trip,
    queries.document_languages,
    queries.token_store_round_trip,
    queries.nearest_embeddings,
    queries.piece_ids,
    queries.chat_perspectives,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.source_divergence,
    queries.byte_pair_round_trip,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``."""
    parser = ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument(
            "--write-to", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(command_line_session(), args.data_dir).write.parquet(args.write_to)


if __name__ == "__main__":
    main()
