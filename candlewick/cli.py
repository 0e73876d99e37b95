"""The command line: one command per job, for a scheduler or a shell to call.

A command exits with 0 if it did its work, and with 1 if a gate held it back, a stage kept failing
or rows did not fit their table.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from candlewick import commands
from candlewick.jobs.compaction import TARGET_FILE_BYTES
from candlewick.jobs.controls import QualityGateError
from candlewick.jobs.daily_run import StageError
from candlewick.operators.quality import MAX_LAG_DAYS
from candlewick.operators.vendor import LOOKBACK_DAYS
from candlewick.plans import catalog
from candlewick.schemas import SchemaError
from candlewick.session import build_session
from candlewick.sources.store import TableNotFound
from candlewick.sources.topics import DEFAULT_PARTITIONS

log = logging.getLogger(__name__)

SUCCESS = 0
FAILURE = 1

_EXPECTED_ERRORS = (QualityGateError, StageError, SchemaError, TableNotFound)

_TOPIC_HELP = "kafka://host:port/name, or a folder that stands in for the topic"
_WATCHLIST_HELP = "Parquet list of the tracked symbols"
_SINCE_HELP = "reload only the Silver months from this day's on"
_LAYER_HELP = "folder or catalog:NAMESPACE for this layer (default: below the root)"
_CHECKPOINT_HELP = "folder for the stream's offsets; the same one resumes it"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run = options.pop("run")
    name = options.pop("command")
    master = options.pop("master")
    try:
        run(build_session(f"candlewick {name}", master), **options)
    except _EXPECTED_ERRORS as error:
        log.error("%s: %s", type(error).__name__, error, exc_info=error.__cause__)
        return FAILURE
    return SUCCESS


def build_parser() -> argparse.ArgumentParser:
    """A parser whose options are named after the parameters of the functions in ``commands``."""
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable[..., None], **locations: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for location, meaning in locations.items():
            added.add_argument(
                f"--{location.replace('_', '-')}", required=True, help=meaning
            )
        return added

    _add_loading_commands(command)
    _add_publishing_commands(command)
    _add_tick_commands(command)
    _add_query_commands(command)
    return parser


def _add_loading_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    vendor = {
        "pulls": "Parquet log of calls",
        "watchlist": _WATCHLIST_HELP,
        "bronze": "target folder",
    }
    added = command(commands.ingest_prices, **vendor)
    _add_int_option(
        added, "--lookback-days", LOOKBACK_DAYS, "days before a pull that are kept"
    )
    _add_output(added)
    _add_output(command(commands.ingest_profiles, **vendor))
    _add_output(
        command(
            commands.scan_files, folder="JSON files", quarantine="table for bad files"
        )
    )

    screening = {"good": "table for good rows", "quarantine": "table for bad rows"}
    _add_bronze_folders(command(commands.screen_prices, **screening))

    added = command(commands.load_prices, silver="Silver price table")
    _add_bronze_folders(added)
    _add_since(added, _SINCE_HELP)
    _add_bronze_folders(command(commands.merge_prices, silver="Silver price table"))

    company = {"bronze": "JSON profiles", "dimension": "company dimension"}
    added = command(commands.merge_companies, **company)
    _add_multi_line(added)
    _add_run_date(added)
    _add_multi_line(command(commands.rebuild_companies, **company))
    _add_multi_line(command(commands.refresh_companies, **company))


def _add_publishing_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    added = command(
        commands.check_prices, prices="price table", results="table of check results"
    )
    _add_int_option(
        added, "--max-lag-days", MAX_LAG_DAYS, "allowed age of the latest bar"
    )
    _add_run_date(added)
    _add_gate(added)

    _add_output(
        command(
            commands.release_prices, prices="price table", downstream="target table"
        )
    )

    gold = {"prices": "Silver price table", "gold": "folder of the Gold tables"}
    command(commands.build_gold, dimension="company dimension", **gold)
    command(commands.refresh_gold, dimension="company dimension", **gold)
    command(commands.refresh_metrics, **gold)

    added = command(
        commands.reconcile,
        silver="Silver price table",
        gold_daily="Gold daily table",
        summary="table of reconciliation results",
    )
    _add_bronze_folders(added)
    _add_gate(added)

    added = command(commands.run_day, root="root folder of the lake")
    added.add_argument(
        "--feed", help="folder with vendor_history, vendor_profiles and watchlist"
    )
    added.add_argument("--silver", help=_LAYER_HELP)
    added.add_argument("--gold", help=_LAYER_HELP)
    _add_run_date(added)
    _add_since(added, _SINCE_HELP)
    _add_gate(added)


def _add_tick_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    added = command(
        commands.publish_ticks,
        source="landed ticks",
        watchlist=_WATCHLIST_HELP,
        topic=_TOPIC_HELP,
    )
    _add_int_option(
        added, "--partitions", DEFAULT_PARTITIONS, "partitions of the topic"
    )

    added = command(
        commands.land_ticks,
        topic=_TOPIC_HELP,
        bronze="folder to land the ticks in",
        dead_letters="folder for undecodable messages",
        progress=_CHECKPOINT_HELP,
    )
    added.add_argument(
        "--avro", action="store_true", help="write Avro containers, not Parquet"
    )
    _add_interval(added)
    _add_interval(
        command(commands.run_feed, topic=_TOPIC_HELP, root="root folder of the lake")
    )

    added = command(commands.compact_ticks, bronze="Bronze tick table")
    _add_int_option(
        added, "--file-bytes", TARGET_FILE_BYTES, "size that files should reach"
    )
    command(
        commands.import_ticks,
        source="folder of Avro files",
        bronze="Bronze tick table",
        quarantine="table for damaged files",
    )

    added = command(
        commands.load_ticks, bronze="Bronze ticks", silver="Silver tick table"
    )
    _add_since(added, "reload only the days from this one on")

    added = command(
        commands.stream,
        source="table or folder to follow",
        target="table to keep; a job's side table goes beside it",
        progress=_CHECKPOINT_HELP,
    )
    added.add_argument(
        "job", choices=commands.STREAM_JOBS, metavar="JOB", help="%(choices)s"
    )
    added.add_argument("--dimension", help="company dimension, for sector-turnover")
    _add_interval(added)


def _add_query_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    added = command(commands.query, data_dir="folder of Parquet datasets")
    added.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="%(choices)s"
    )
    _add_output(added)

    added = command(commands.diff_prices, prices="Silver price table")
    added.add_argument("--as-of", type=instant, required=True, help=instant.__doc__)
    _add_output(added)

    added = command(commands.sql, root="root folder of the lake")
    added.add_argument("statement")
    added.add_argument("--as-of", type=instant, help=instant.__doc__)
    _add_output(added)


def instant(text: str) -> datetime:
    """An ISO 8601 date or time, as UTC unless it has an offset."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _add_bronze_folders(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--bronze", nargs="+", required=True, help="folders of JSON price records"
    )
    _add_multi_line(parser)


def _add_multi_line(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--multi-line", action="store_true", help="each file is one JSON record"
    )


def _add_int_option(
    parser: argparse.ArgumentParser, flag: str, default: int, meaning: str
) -> None:
    parser.add_argument(
        flag, type=int, default=default, help=f"{meaning} (default: {default})"
    )


def _add_run_date(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    meaning = (
        "new Parquet folder or catalog:TABLE for the result; else it is printed as CSV"
    )
    parser.add_argument("--output", help=meaning)


def _add_since(parser: argparse.ArgumentParser, meaning: str) -> None:
    parser.add_argument("--since", type=date.fromisoformat, help=meaning)


def _add_gate(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--gate", action="store_true", help="stop and fail unless all checks pass"
    )


def _add_interval(parser: argparse.ArgumentParser) -> None:
    meaning = 'keep running, with a batch every so often ("30 seconds"); else end when caught up'
    parser.add_argument("--interval", help=meaning)
