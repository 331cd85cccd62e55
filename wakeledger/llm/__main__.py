"""Run a corpus query from the command line: ``python -m wakeledger.llm --help``."""

from argparse import ArgumentParser

from wakeledger.llm import queries
from wakeledger.session import get_session

QUERIES = (
    queries.document_languages,
    queries.exact_groups,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.personal_data,
    queries.url_verdicts,
    queries.source_mix,
    queries.balanced_shards,
    queries.token_digests,
    queries.nearest_vectors,
    queries.vector_codes,
    queries.ranked_documents,
    queries.page_texts,
)


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = ArgumentParser(prog="python -m wakeledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--tables", required=True, help="folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
