"""Command-line interface with one subcommand per job. Reports are printed as JSON."""

import json
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from churnlens import commands
from churnlens.errors import ChurnLensError
from churnlens.functions.csv_text import NULL_VALUES
from churnlens.jobs.logs import MIN_AUC, MAX_LOG_LOSS
from churnlens.models.boosting import PRODUCTION_SETTINGS
from churnlens.models.registry import DEFAULT_MODEL
from churnlens.operators.membership import GRACE_DAYS
from churnlens.operators.online import KEY_PREFIX
from churnlens.plans.catalog import QUERIES
from churnlens.schemas import RAW_TABLES, TABLES
from churnlens.session import build_session
from churnlens.sources.warehouse import Warehouse

ArgumentSpec = tuple[str, dict]


def _positional_arg(name: str, **kwargs: object) -> ArgumentSpec:
    return name, kwargs


def _optional_arg(name: str, **kwargs: object) -> ArgumentSpec:
    return f"--{name.replace('_', '-')}", kwargs


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


_DATE_KWARGS = {"type": date.fromisoformat, "help": "YYYY-MM-DD"}
_FOLDER_ARG = _positional_arg("folder")
_REFERENCE_DATE_OPTION = _optional_arg("reference_date", **_DATE_KWARGS)
_FROM_HISTORY_OPTION = _optional_arg(
    "from_history",
    action="store_true",
    help="read the newest stored documents, not the snapshot",
)
_INTERVAL_OPTION = _optional_arg(
    "every", help='an interval such as "1 minute"; without it, catch up and stop'
)
_ROWS_OPTION = _optional_arg(
    "rows", type=_count_or_all, default=20, help='how many rows to print, or "all"'
)
_MODEL_OPTION = _optional_arg(
    "model", default=DEFAULT_MODEL, help="the model's name; default: %(default)s"
)
_ONLINE_STORE_OPTIONS = [
    _optional_arg(
        "prefix",
        default=KEY_PREFIX,
        help="what each key starts with; default: %(default)s",
    ),
    _optional_arg(
        "store",
        help="the folder of an external file store, in place of the warehouse's own",
    ),
]
_BOOSTING_OPTIONS = [
    _optional_arg(name, type=type(value), default=value, help="default: %(default)s")
    for name, value in asdict(PRODUCTION_SETTINGS).items()
]

_COMMANDS: dict[Callable, list[ArgumentSpec]] = {
    commands.ingest: [
        *(_optional_arg(table, required=True, metavar="CSV") for table in RAW_TABLES),
        _optional_arg("buckets", type=int, help="default: by the size of the files"),
        _optional_arg(
            "null_words",
            nargs="*",
            default=NULL_VALUES,
            help="what else stands for null",
        ),
    ],
    commands.bulk_load: [_FOLDER_ARG],
    commands.adopt: [
        _FOLDER_ARG,
        _optional_arg("tables", nargs="+", choices=TABLES, default=list(TABLES)),
    ],
    commands.check: [],
    commands.subscriber: [_positional_arg("msno"), _ROWS_OPTION],
    commands.snapshot: [
        _REFERENCE_DATE_OPTION,
        _optional_arg(
            "point_in_time",
            action="store_true",
            help="ignore later and undated history",
        ),
    ],
    commands.derive_labels: [
        _positional_arg("dates", nargs="+", **_DATE_KWARGS),
        _optional_arg("grace_days", type=int, default=GRACE_DAYS),
    ],
    commands.backfill: [_positional_arg("dates", nargs="+", **_DATE_KWARGS)],
    commands.keep_history: [],
    commands.publish_online: _ONLINE_STORE_OPTIONS,
    commands.train: [_FROM_HISTORY_OPTION, _MODEL_OPTION, *_BOOSTING_OPTIONS],
    commands.retrain: [
        _positional_arg("cut_off", **_DATE_KWARGS),
        _MODEL_OPTION,
        *_BOOSTING_OPTIONS,
    ],
    commands.versions: [_MODEL_OPTION, _ROWS_OPTION],
    commands.run: [
        _REFERENCE_DATE_OPTION,
        _MODEL_OPTION,
        *_ONLINE_STORE_OPTIONS,
        *_BOOSTING_OPTIONS,
    ],
    commands.run_day: [
        _FOLDER_ARG,
        _positional_arg("run_date", **_DATE_KWARGS),
        _MODEL_OPTION,
    ],
    commands.score: [_FROM_HISTORY_OPTION, _MODEL_OPTION],
    commands.report: [_FROM_HISTORY_OPTION, _MODEL_OPTION],
    commands.predict: [_positional_arg("msno", nargs="+"), _MODEL_OPTION],
    commands.log_responses: [],
    commands.link_feedback: [],
    commands.monitor: [
        _optional_arg("least_auc", type=float, default=MIN_AUC),
        _optional_arg("most_log_loss", type=float, default=MAX_LOG_LOSS),
    ],
    commands.purge: [
        _positional_arg(
            "before", type=datetime.fromisoformat, help="a UTC date or time"
        )
    ],
    commands.compact: [_positional_arg("tables", nargs="*")],
    commands.serve: [_FOLDER_ARG, _INTERVAL_OPTION, _MODEL_OPTION],
    commands.follow_traffic: [_FOLDER_ARG, _INTERVAL_OPTION],
    commands.follow_deliveries: [_FOLDER_ARG, _INTERVAL_OPTION],
    commands.follow_usage: [
        _FOLDER_ARG,
        _positional_arg("as_of", **_DATE_KWARGS),
        _INTERVAL_OPTION,
    ],
    commands.follow_billing: [
        _FOLDER_ARG,
        _positional_arg("as_of", **_DATE_KWARGS),
        _INTERVAL_OPTION,
    ],
    commands.follow_alerts: [_FOLDER_ARG, _INTERVAL_OPTION],
    commands.follow_quality: [
        _FOLDER_ARG,
        _positional_arg("feedback"),
        _INTERVAL_OPTION,
    ],
    commands.query: [
        _positional_arg(
            "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
        ),
        _FOLDER_ARG,
        _ROWS_OPTION,
    ],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and their options."""
    parser = ArgumentParser(
        prog="churnlens", description="Subscription churn analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument, kwargs in arguments:
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("churnlens").setLevel(logging.INFO)
    command = options.pop("command")
    warehouse = Warehouse(
        build_session(options.pop("master")), options.pop("warehouse")
    )
    try:
        report = command(warehouse, **options)
    except ChurnLensError as error:
        print(f"churnlens: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False, default=str))
    return 0
