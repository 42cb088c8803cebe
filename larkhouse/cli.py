"""Command-line interface. Run ``python -m larkhouse COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from larkhouse.commands import COMMANDS, STREAMS, utc_now
from larkhouse.errors import LarkhouseError
from larkhouse.functions.sql import to_naive_utc
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.plans.metrics import DETECTION_METRICS
from larkhouse.rules import DEFAULT_RULES, Rules
from larkhouse.session import build_session
from larkhouse.sources.inputs import Inputs
from larkhouse.sources.partitions import DEFAULT_LAYOUT, GRAINS, Layout
from larkhouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Exit code for non-retryable failures: the job rejected its input or failed a check.
EXIT_REJECTED = 3

_MAX_DISPLAY_ROWS = 40


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime."""
    return to_naive_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    """Parse an integer number of seconds into a timedelta."""
    return timedelta(seconds=int(text))


def rules_file(path: str) -> Rules:
    """Read rules from a local TOML file."""
    try:
        return Rules.from_toml(Path(path).read_text())
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


_POSITIONALS = {
    "name": {"help": "name of the query"},
    "statement": {"help": "a Spark SQL query"},
    "job": {"choices": STREAMS},
    "name_list": {"choices": ("taxonomy", "species_common_names")},
    "csv": {
        "help": "CSV with the header scientific_name,common_name, such as OUTPUT/taxonomy_csv of update-taxonomy"
    },
}
_OPTIONS = {
    "inputs": {"required": True, "help": "folder with the hub's input tables"},
    "warehouse": {
        "required": True,
        "help": "folder of the stored bronze, silver and gold tables",
    },
    "grain": {
        "choices": GRAINS,
        "default": DEFAULT_LAYOUT.grain,
        "help": "period by which large tables are stored",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_LAYOUT.buckets,
        "help": "groups of devices that are stored apart",
    },
    "rules": {
        "type": rules_file,
        "default": DEFAULT_RULES,
        "help": "TOML file of rules that replace the defaults",
    },
    "output": {"required": True, "help": "folder to write to"},
    "backups": {"required": True, "help": "folder that the backup command writes to"},
    "rebuilt": {"required": True, "help": "folder of the warehouse to compare with"},
    "run_no": {
        "required": True,
        "type": int,
        "help": "higher for each run, and the same for a retry",
    },
    "copies": {
        "required": True,
        "help": "folder with detections/DEVICE.db and telemetry/DEVICE.db",
    },
    "save_to": {"help": "folder in which to write the whole result as NAME.parquet"},
    "as_of": {
        "type": moment,
        "help": "the moment that counts as now, in UTC unless it has an offset",
    },
    "start": {"type": date.fromisoformat, "help": "first local date"},
    "end": {"type": date.fromisoformat, "help": "last local date"},
    "stop_on_failed_test": {
        "action": "store_true",
        "help": "fail, with gold unchanged, if a data test fails",
    },
    "test_mode": {
        "action": "store_true",
        "help": "merge into clones and leave the real tables alone",
    },
    "full": {
        "action": "store_true",
        "help": "rebuild the enriched table in place of updating it",
    },
    "by": {"nargs": "+", "default": [], "choices": DETECTION_METRICS.dimensions},
    "measures": {"nargs": "+", "choices": DETECTION_METRICS.measures},
    "where": {"help": "SQL condition on the dimensions"},
    "backfill": {
        "action": "store_true",
        "help": "feed a new job the input folder's history first",
    },
    "every": {
        "type": seconds,
        "help": "keep running, with this many seconds between micro-batches",
    },
    "max_bytes": {
        "type": int,
        "default": 64 << 30,
        "help": "size limit of a micro-batch",
    },
}
# Command parameters that are built from multiple CLI options.
_OPTION_GROUPS = {
    "warehouse": ["warehouse", "rules", "grain", "buckets"],
    "layout": ["grain", "buckets"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="larkhouse",
        description="Lakehouse jobs for a fleet of wildlife recorders.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        param_names = list(inspect.signature(command).parameters)
        for name in (
            option
            for param in param_names
            for option in _OPTION_GROUPS.get(param, [param])
        ):
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            else:
                subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larkhouse").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = command(**_opened(spark, options))
            if result is not None:
                result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except LarkhouseError as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return EXIT_REJECTED
    return 0


def _opened(spark: SparkSession, options: dict) -> dict:
    if "inputs" in options:
        options["inputs"] = Inputs(spark, options["inputs"])
    if "grain" in options:
        options["layout"] = Layout(options.pop("grain"), options.pop("buckets"))
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options.pop("rules"), options.pop("layout")
        )
    if "as_of" in options:
        options["as_of"] = options["as_of"] or utc_now()
    return options
