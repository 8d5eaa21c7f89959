"""Run one operator for training text, from a Parquet table to a new Parquet folder."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from forecourt.llm.chat import format_conversations, text_parts
from forecourt.llm.fingerprints import compare_versions
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.lines import drop_duplicate_lines
from forecourt.llm.mixing import Mixture, named_weights
from forecourt.llm.packing import Packer, assemble_sequences
from forecourt.llm.quality import QualityFilter
from forecourt.llm.secret_scan import SecretLedger
from forecourt.llm.substrings import drop_repeated_passages
from forecourt.llm.suffix_dedup import drop_repeated_strings
from forecourt.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails without overwriting if the output directory already exists."""
    options = _build_parser().parse_args(argv)
    spark = build_session(f"forecourt-{options.job}")
    options.run(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _run_quality_filter(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep documents that pass the quality filter."""
    return QualityFilter(
        min_words=options.min_words, min_probability=options.min_probability
    ).keep(docs)


def _run_line_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop lines that also appear in a document with a lower ID."""
    return drop_duplicate_lines(docs, options.min_chars)


def _run_near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, options.shingle_words, options.threshold)


def _run_passage_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence."""
    return drop_repeated_passages(docs, options.min_words)


def _run_substring_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove all occurrences of byte strings that appear more than once."""
    return drop_repeated_strings(docs, options.min_bytes)


def _run_fingerprinting(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each text's fingerprint, and its likeness to other columns of texts."""
    return compare_versions(docs, *options.versions)


def _run_secret_scan(versions: DataFrame, options: Namespace) -> DataFrame:
    """List rows that contain secrets, scanning only content not already in the ledger."""
    scan_results = SecretLedger(versions.sparkSession, options.ledger).scan(
        versions, options.names
    )
    return scan_results.where(size("findings") > 0)


def _run_chat_formatting(turns: DataFrame, options: Namespace) -> DataFrame:
    """Format conversations from the parts column, or from the text column if parts is missing."""
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_parts("text"))
    return format_conversations(turns, loss_role=options.loss_role)


def _run_source_mixing(docs: DataFrame, options: Namespace) -> DataFrame:
    """Upsample or downsample documents according to their source weights."""
    weights = named_weights(dict(options.weights), options.other_weight)
    return Mixture(
        weights, options.total_share, options.max_epochs, seed=options.seed
    ).sample(docs)


def _run_sequence_packing(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        Packer(options.capacity).pack_documents(docs, options.tokenizer, options.end_id)
    )


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m forecourt.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable[[DataFrame, Namespace], DataFrame]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_option = add_job("quality", _run_quality_filter)
    add_option(
        "--min-words",
        type=int,
        default=QualityFilter.min_words,
        help="shorter documents go",
    )
    add_option(
        "--min-probability",
        type=float,
        default=QualityFilter.min_probability,
        help="of being good",
    )
    add_option = add_job("lines", _run_line_dedup)
    add_option("--min-chars", type=int, default=10, help="shorter lines always stay")
    add_option = add_job("near-duplicates", _run_near_dedup)
    add_option("--shingle-words", type=int, default=5, help="words in a shingle")
    add_option(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )
    add_option = add_job("passages", _run_passage_dedup)
    add_option("--min-words", type=int, default=20, help="shorter repeats stay")
    add_option = add_job("strings", _run_substring_dedup)
    add_option("--min-bytes", type=int, default=400, help="shorter repeats stay")
    add_option = add_job("fingerprints", _run_fingerprinting)
    add_option(
        "--versions",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="other texts to compare with",
    )
    add_option = add_job("secrets", _run_secret_scan)
    add_option(
        "--ledger", required=True, help="the folder that remembers earlier scans"
    )
    add_option(
        "--names",
        nargs="+",
        default=["doc_id"],
        metavar="COLUMN",
        help="what tells where a text stands",
    )
    add_option = add_job("chat", _run_chat_formatting)
    add_option("--loss-role", default="assistant", help="whose text is learned")
    add_option = add_job("mix", _run_source_mixing)
    add_option(
        "--weights",
        nargs="+",
        type=_parse_source_weight,
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--other-weight",
        type=float,
        default=0.0,
        help="of each source that is not named",
    )
    add_option(
        "--total-share",
        type=float,
        default=Mixture.total_share,
        help="the mix's words over the corpus's",
    )
    add_option(
        "--max-epochs",
        type=float,
        default=Mixture.max_epochs,
        help="how often a source may be taken",
    )
    add_option("--seed", type=int, default=Mixture.seed, help="of the draws")
    add_option = add_job("pack", _run_sequence_packing)
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    add_option(
        "--capacity", type=int, default=Packer.capacity, help="tokens in a sequence"
    )
    add_option(
        "--end-id", type=int, default=0, help="the token that ends each document"
    )
    return parser
