"""Run one training-data operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from iocflow.llm import queries
from iocflow.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_labels,
    queries.simhash_components,
    queries.repeated_passages,
    queries.embedding_components,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.byte_bpe_round_trip,
    queries.huffman_token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m iocflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        if query is queries.huffman_token_files:
            subparser.add_argument(
                "--files", dest="out_dir", help="a new folder for the token files"
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, data_dir, output_path = map(options.pop, ("query", "data", "out"))
    query(build_session(), data_dir, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
