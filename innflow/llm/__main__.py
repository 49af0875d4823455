"""Command-line entry point for the predefined queries. Pass this file to spark-submit."""

import argparse
from collections.abc import Sequence

from innflow.llm import queries
from innflow.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.document_languages,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.secret_findings,
        queries.language_model_scores,
        queries.source_mix,
        queries.packed_sequences,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="innflow.llm", description="Training-data operators."
    )
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("--inputs", required=True, help="a folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(args.master), args.inputs)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
