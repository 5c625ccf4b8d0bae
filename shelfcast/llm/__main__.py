"""CLI for the text operators: ``python -m shelfcast.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import get_session
from shelfcast.sources.storage import save_parquet

COMMANDS = [
    queries.line_dedup,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.quality_rules,
    queries.toxicity,
    queries.url_filter,
    queries.language_id,
    queries.source_mixing,
    queries.chat_examples,
    queries.byte_bpe,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "shelfcast.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.add_argument("data_dir", help="the folder that holds the text tables")
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_session(f"shelfcast {args.query.__name__}")
    save_parquet(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
