"""Run a job from the command line. The exit status is 0 only if the job succeeded."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from forecourt import commands
from forecourt.operators.cleaning import parse_watermark
from forecourt.operators.load_testing import HOT_SHARE, SEED, STRESS_FACTOR
from forecourt.plans.backlog import FILES_PER_BATCH
from forecourt.queries.index import QUERIES
from forecourt.rules import Rules
from forecourt.session import build_session
from forecourt.sinks.compaction import TARGET_FILE_BYTES
from forecourt.sinks.warehouse import WarehouseTable

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]

_DEFAULT = "default: %(default)s"

# What INPUT can be. Only files that each bring their own header can go through the raw gates.
_FILE_SOURCES = {
    "csv": "CSV files, each under its own header",
    "feed_files": "the folder that holds the table of uploads",
}
_RECORD_SOURCES = {
    **_FILE_SOURCES,
    "export": "CSV files that all have the same header",
    "raw_listings": "the folder that holds the table of landed adverts",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit status. Faulty ones fail before Spark starts."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        spark = build_session(f"forecourt {options.job}")
        spark.sparkContext.setLogLevel(options.spark_log_level)
        options.run(spark, options)
    except Exception:
        log.exception("The job %s failed", options.job)
        return 1
    log.info("The job %s is complete", options.job)
    return 0


def build_parser() -> ArgumentParser:
    """The jobs and their options."""
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(run: Command, *groups: OptionGroup) -> ArgumentParser:
        job = jobs.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        job.add_argument(
            "--input",
            required=True,
            help="the files, or the folder that holds the tables",
        )
        job.add_argument("--spark-log-level", default="WARN", help=_DEFAULT)
        for add_options in groups:
            add_options(job)
        return job

    add(commands.validate, _files, _rules)
    add(commands.load, _records, _output, _watermark, _warehouse, _accounting, _rules)
    add(commands.stats, _records, _output)
    add(commands.stress, _records, _output, _inflation)
    add(commands.daily, _files, _output, _watermark, _warehouse, _rules)
    add(commands.quarantine, _records, _output, _rules)
    add(commands.replay, _output, _rules)
    add(commands.load_days, _output, _rules)
    add(commands.withdraw, _output, _rules)
    add(commands.refresh, _records, _output, _watermark, _rules)
    add(commands.incremental, _output, _rules)
    add(commands.upsert, _output, _since, _rules)
    add(commands.running_stats, _output, _since, _rules)
    add(commands.train_prices, _output, _rules)

    backlog = add(commands.backlog, _files, _output, _rules)
    backlog.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help=f"on average; {_DEFAULT}",
    )

    scoring = add(commands.score_prices, _output, _rules)
    scoring.add_argument(
        "--model", required=True, help="the folder that train-prices wrote to"
    )

    compaction = add(commands.compact)
    compaction.add_argument(
        "--output", help="the folder to write to; only for year folders without batches"
    )
    compaction.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help=_DEFAULT
    )

    report = add(commands.report, _output, _watermark, _rules)
    report.add_argument(
        "name", choices=sorted(QUERIES), metavar="QUERY", help="one of %(choices)s"
    )

    stream = add(commands.stream, _output, _rules)
    stream.add_argument(
        "name",
        choices=list(commands.STREAMS),
        metavar="STREAM",
        help="one of %(choices)s",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='time between micro-batches, such as "5 minutes"',
    )
    return parser


def _files(job: ArgumentParser) -> None:
    _add_source_args(job, _FILE_SOURCES)


def _records(job: ArgumentParser) -> None:
    _add_source_args(job, _RECORD_SOURCES)


def _add_source_args(job: ArgumentParser, sources: dict[str, str]) -> None:
    meanings = "; ".join(f"{name}: {meaning}" for name, meaning in sources.items())
    job.add_argument(
        "--source",
        choices=list(sources),
        default="csv",
        help=f"what INPUT is ({meanings}); {_DEFAULT}",
    )
    job.add_argument(
        "--block-lines",
        type=int,
        help="spread huge uploads over the cluster in blocks of so many lines",
    )


def _output(job: ArgumentParser) -> None:
    job.add_argument("--output", required=True, help="the folder to write to")


def _watermark(job: ArgumentParser) -> None:
    def checked(text: str) -> str:
        try:
            parse_watermark(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from None
        return text

    job.add_argument(
        "--watermark",
        type=checked,
        metavar="YYYY-MM-DD",
        help="default: none, which keeps every row",
    )


def _since(job: ArgumentParser) -> None:
    job.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip rows that landed before this ISO time",
    )


def _warehouse(job: ArgumentParser) -> None:
    group = job.add_argument_group("warehouse table")
    group.add_argument("--table", default=WarehouseTable.name, help=_DEFAULT)
    group.add_argument(
        "--table-location", help="where its files go; default: left to the catalog"
    )
    group.add_argument("--table-format", default=WarehouseTable.format, help=_DEFAULT)


def _accounting(job: ArgumentParser) -> None:
    group = job.add_argument_group(
        "accounting", "For files that each have their own header."
    )
    group.add_argument(
        "--account",
        metavar="FOLDER",
        help="where to write what became of each file and its records",
    )
    group.add_argument(
        "--strict", action="store_true", help="load nothing if a file lacks a column"
    )


def _inflation(job: ArgumentParser) -> None:
    group = job.add_argument_group("inflation")
    group.add_argument(
        "--hot-make", help="the make that copies are moved to; default: the commonest"
    )
    group.add_argument(
        "--factor",
        type=int,
        default=STRESS_FACTOR,
        help=f"copies of each row; {_DEFAULT}",
    )
    group.add_argument(
        "--share",
        type=float,
        default=HOT_SHARE,
        help=f"the share that is moved; {_DEFAULT}",
    )
    group.add_argument("--seed", type=int, default=SEED, help=_DEFAULT)


def _rules(job: ArgumentParser) -> None:
    group = job.add_argument_group(
        "rules", "A time without a zone is UTC. Bounds are inclusive."
    )
    defaults = Rules()
    for rule in fields(Rules):
        flag = f"--{rule.name.replace('_', '-')}"
        if rule.type is datetime:
            group.add_argument(
                flag,
                type=datetime.fromisoformat,
                help="default: now, in a stream for each batch anew",
            )
        else:
            group.add_argument(
                flag,
                type=rule.type,
                default=getattr(defaults, rule.name),
                help=_DEFAULT,
            )
