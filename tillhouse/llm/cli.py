"""Run a corpus operator on a directory of Parquet tables and write the result."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality_rules import build_quality_metrics, rule_ablations
from tillhouse.llm.token_files import write_token_files
from tillhouse.llm.tokenizer import Encoder
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.session import build_session

Job = Callable[[SparkSession, Namespace], None]

_QUERIES = (
    queries.rule_verdicts,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_notices,
    queries.url_verdicts,
)


def rule_ledger(spark: SparkSession, args: Namespace) -> None:
    """Write each document's quality metrics and failed rules, and print the rule ablations."""
    metrics = build_quality_metrics(
        read_table(spark, args.corpus, "documents"), args.output
    )
    rule_ablations(metrics).show(truncate=False)


def packed_pieces(spark: SparkSession, args: Namespace) -> None:
    """Write the tokenized corpus as segments, each with its position in a 1,024-token sequence."""
    queries.build_training_segments(
        read_table(spark, args.corpus, "documents")
    ).write.parquet(args.output)


def token_files(spark: SparkSession, args: Namespace) -> None:
    """Write the corpus as Arrow files of fixed-length sequences that a trainer can memory-map."""
    encoder = Encoder(spark, args.tokenizer, args.end_id)
    documents = read_table(spark, args.corpus, "documents")
    write_token_files(documents, encoder, args.output, args.length)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser("tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in (*map(_storing, _QUERIES), rule_ledger, packed_pieces, token_files):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--corpus", required=True, help="the folder of tables to read"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    token_parser = subparsers.choices[token_files.__name__]
    token_parser.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    token_parser.add_argument(
        "--end-id", required=True, type=int, help="the id after each document"
    )
    token_parser.add_argument(
        "--length", type=int, default=2048, help="the ids in each sequence"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    with scratch_scope():
        args.job(build_session(args.command), args)


def _storing(query: Callable[[SparkSession, str], DataFrame]) -> Job:
    @wraps(query)
    def write_result(spark: SparkSession, args: Namespace) -> None:
        query(spark, args.corpus).write.parquet(args.output)

    return write_result
