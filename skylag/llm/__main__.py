"""Run one operator on a data directory: `python -m skylag.llm QUERY --data FOLDER [--out FOLDER]`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from skylag.cli.common import add_out_option, output_result, session, summary
from skylag.llm.byte_bpe import encode_and_decode
from skylag.llm.decontamination import find_benchmark_leaks
from skylag.llm.language_id import identify_languages
from skylag.llm.near_dedup import find_near_duplicates
from skylag.llm.pii import pseudonymize_documents
from skylag.llm.quality import judge_document_quality
from skylag.llm.substring_dedup import dedup_passages
from skylag.llm.suffix_dedup import dedup_byte_strings
from skylag.llm.token_counts import count_document_tokens
from skylag.llm.toxicity import score_document_toxicity

QUERIES = (
    dedup_passages,
    dedup_byte_strings,
    find_near_duplicates,
    find_benchmark_leaks,
    judge_document_quality,
    score_document_toxicity,
    identify_languages,
    pseudonymize_documents,
    encode_and_decode,
    count_document_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m skylag.llm",
        description="Prepare text for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=summary(query), description=summary(query)
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        add_out_option(subparser)
    args = parser.parse_args(argv)
    output_result(args.query(session(), args.data), args)


if __name__ == "__main__":
    main()
