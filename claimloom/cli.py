"""Run the claim jobs and the named queries from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.risk import THRESHOLD_PRESETS, Thresholds
from claimloom.plans import (
    current_claims,
    evaluation,
    experiments,
    gold,
    housekeeping,
    quality,
    registry,
    scoring,
    store,
    training,
)
from claimloom.plans.classifier import Boosting
from claimloom.queries.catalog import QUERIES
from claimloom.session import build_session
from claimloom.sources.database import export_table
from claimloom.sources.tables import save
from claimloom.streaming import claims, events, monitors, platform, serving
from claimloom.streaming.runner import await_query

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a folder of tables, and store the result if given an output."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return save(result_df, output) if output else result_df


# Each job becomes a subcommand, and each of its parameters after the session becomes an option.
JOBS = (
    claims.ingest_claims,
    quality.validate_bronze,
    current_claims.merge_current_claims,
    claims.stream_gold,
    claims.stream_windows,
    gold.backfill_gold,
    gold.merge_into_gold,
    store.seed_store,
    store.refresh_store,
    store.snapshot_views,
    store.backfill_snapshots,
    serving.stream_into_store,
    registry.copy_registry,
    training.train_model,
    training.retrain_model,
    training.train_outcome_model,
    training.train_and_decide,
    evaluation.promote_if_better,
    experiments.tune_model,
    experiments.backtest_retraining,
    experiments.compare_feature_sets,
    experiments.score_extended,
    scoring.split_requests,
    scoring.score_requests,
    serving.stream_scores,
    scoring.predict_gold,
    scoring.predict_bronze,
    scoring.decide_messages,
    events.load_events,
    events.load_decision_lines,
    events.load_outcome_lines,
    events.drop_redeliveries,
    events.track_claim_status,
    housekeeping.quarantine_messages,
    housekeeping.republish_decisions,
    housekeeping.deduplicate_decisions,
    housekeeping.compact_log,
    monitors.stream_dashboard,
    monitors.stream_score_drift,
    monitors.match_outcomes,
    platform.run_platform,
    export_table,
    query,
)


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``2h`` or ``1d``."""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def thresholds(text: str) -> Thresholds:
    """Parse decision thresholds from a preset name or ``DECLINE,REVIEW``."""
    return THRESHOLD_PRESETS.get(text) or Thresholds(*map(float, text.split(",")))


def boosting(text: str) -> Boosting:
    """Parse boosting parameters from ``DEPTH,TREES``."""
    return Boosting(*map(int, text.split(",")))


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": instant, "metavar": "ISO_TIME|now"},
    timedelta: {"type": duration, "metavar": "N(s|m|h|d)"},
    Thresholds: {"type": thresholds, "metavar": "PRESET|DECLINE,REVIEW"},
    Boosting: {"type": boosting, "metavar": "DEPTH,TREES"},
    Sequence[Boosting]: {"type": boosting, "metavar": "DEPTH,TREES", "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job in ``JOBS``."""
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE.get(param_type, {"type": param_type}),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print a preview of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    result = options.pop("job")(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result = await_query(result)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result:
        print(json.dumps(result))
