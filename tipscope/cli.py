"""Command-line interface. Arguments are validated before Spark starts, so an invalid call writes nothing."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tipscope.jobs.rank import JOBS, run_ranking
from tipscope.operators import report
from tipscope.operators.lookup import get_latest_zones
from tipscope.operators.ranking import DEFAULT_TOP_K
from tipscope.plans.catalog import get_all_queries
from tipscope.session import build_session
from tipscope.sources.exports import write_table
from tipscope.sources.files import InputError
from tipscope.sources.rankings import FORMATS, read_ranking
from tipscope.sources.zone_csv import read_zone_lines
from tipscope.streaming.base import file_stream, trip_stream
from tipscope.streaming.rankings import (
    LiveHourlyStats,
    LiveRankings,
    MixedLayoutRankings,
)
from tipscope.streaming.timelines import DailyClose, PickupSpells, SlidingTips
from tipscope.streaming.trips import EnrichedTrips, TipAlerts, UniqueTrips
from tipscope.workspace import materialize

STREAMS = {
    "top": LiveRankings,
    "mixed-top": MixedLayoutRankings,
    "hourly": LiveHourlyStats,
    "enrich": EnrichedTrips,
    "dedupe": UniqueTrips,
    "alerts": TipAlerts,
    "daily": DailyClose,
    "sliding": SlidingTips,
    "spells": PickupSpells,
}
# Parsers for ``--set name=value`` values, keyed by the type of the parameter's default.
_READERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: {"true": True, "false": False}.__getitem__,
}


class UsageError(Exception):
    """Raised when arguments are individually valid but incompatible with each other."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except UsageError as error:
        parser.error(str(error))
    except (InputError, AnalysisException) as error:
        print(f"tipscope: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(
        prog="tipscope",
        description="Measure tipping by pickup zone. Locations are local paths or URIs.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    rank_parser = subparsers.add_parser(
        "rank", help="publish the most generous zones from raw trip files"
    )
    rank_parser.add_argument(
        "trips",
        help="a Parquet file, or a folder of them whose column types may differ",
    )
    rank_parser.add_argument("lookup", help="the zone lookup CSV file")
    rank_parser.add_argument(
        "output", help="prefix of the output folders, such as results/top"
    )
    rank_parser.add_argument(
        "job",
        type=int,
        choices=sorted(JOBS),
        help="1 weights by trip, 2 by hour, 3 does both",
    )
    rank_parser.add_argument(
        "--top", type=_positive, default=DEFAULT_TOP_K, help="number of zones to list"
    )
    rank_parser.add_argument(
        "--keep-invalid",
        action="store_true",
        help="also rank missing and negative zone ids",
    )
    rank_parser.add_argument(
        "--formats",
        nargs="+",
        choices=FORMATS,
        default=FORMATS,
        help="formats to publish",
    )
    rank_parser.set_defaults(run=_rank)

    report_parser = subparsers.add_parser("report", help="summarize a saved ranking")
    report_parser.add_argument("ranking", help="a ranking saved as JSON Lines")
    report_parser.add_argument(
        "--top", type=_positive, default=10, help="number of zones to list"
    )
    report_parser.add_argument(
        "--bins", type=_positive, default=20, help="number of histogram bins"
    )
    report_parser.set_defaults(run=_report)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current as trip files arrive"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("trips", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "output", help="the folder for the job's tables and checkpoints"
    )
    stream_parser.add_argument(
        "--lookup", help="the zone lookup CSV file, for the jobs that name zones"
    )
    stream_parser.add_argument(
        "--history", help="the Parquet trips from which 'alerts' learns its thresholds"
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    stream_parser.set_defaults(run=_stream)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("folder", help="the data folder")
    query_parser.add_argument(
        "--output", help="where a query that stores tables or a model puts them"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters, such as seed=7",
    )
    query_parser.add_argument(
        "--save",
        help="write the rows to this Parquet table instead of printing the first ones",
    )
    query_parser.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _rank(args: argparse.Namespace) -> None:
    options = {
        "k": args.top,
        "drop_invalid": not args.keep_invalid,
        "formats": sorted(set(args.formats)),
    }
    run = run_ranking(
        build_session("tipscope rank"),
        args.trips,
        args.lookup,
        args.output,
        args.job,
        **options,
    )
    print(run.timing_report())


def _report(args: argparse.Namespace) -> None:
    ranking = read_ranking(build_session("tipscope report"), args.ranking)
    report.get_top_ranked_zones(ranking, args.top).show(args.top, truncate=False)
    borough_means = report.compute_borough_means(ranking)
    borough_means.show(borough_means.count(), truncate=False)
    report.compute_mean_histogram(ranking, args.bins).orderBy("bin").show(args.bins)


def _stream(args: argparse.Namespace) -> None:
    job_class = STREAMS[args.job]
    needs_lookup = "zones" in inspect.signature(job_class).parameters
    if needs_lookup and not args.lookup:
        raise UsageError(f"the stream '{args.job}' needs --lookup")
    if args.history and job_class is not TipAlerts:
        raise UsageError("only the stream 'alerts' takes --history")

    spark = build_session(f"tipscope stream {args.job}")
    options = (
        {"zones": materialize(get_latest_zones(read_zone_lines(spark, args.lookup)))}
        if needs_lookup
        else {}
    )
    job = job_class(spark, args.output, **options)
    if args.history:
        job.learn(spark.read.parquet(args.history))
    read_stream = file_stream if job_class is MixedLayoutRankings else trip_stream
    job.run(read_stream(spark, args.trips), args.every)


def _query(args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    options = dict(_parse_setting(query, setting) for setting in args.set)
    if args.output:
        if "output" not in inspect.signature(query).parameters:
            raise UsageError(
                f"{args.name} stores nothing of its own; use --save to keep its rows"
            )
        options["output"] = args.output

    result = query(build_session(f"tipscope {args.name}"), args.folder, **options)
    if args.save:
        write_table(result, args.save)
    else:
        result.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        settings = "".join(
            f" [{key}={str(default).lower()}]"
            for key, default in _get_query_defaults(query).items()
        )
        print(f"{name:26}{inspect.getdoc(query)}{settings}")


def _get_query_defaults(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _READERS
    }


def _parse_setting(query: Callable, text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, _READERS[type(_get_query_defaults(query)[name])](value)
    except (KeyError, ValueError):
        raise UsageError(
            f"{query.__name__} cannot take {text!r}; the command 'list' shows its parameters"
        ) from None
