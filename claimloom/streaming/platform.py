"""Run the whole platform as a single job that an external scheduler can call at any frequency."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from claimloom.functions.time import DAY, EPOCH, HOUR, micros
from claimloom.plans.classifier import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    EmptyTrainingSetError,
)
from claimloom.plans.events import DECISIONS, OUTCOMES
from claimloom.plans.gold import gold_table, read_gold
from claimloom.plans.registry import MODEL_NAME, PRODUCTION, ModelRegistry
from claimloom.plans.scoring import ScoringOutput
from claimloom.plans.store import LOOKBACK, OnlineStore
from claimloom.plans.training import RETRAIN_TIME_OF_DAY, train_version
from claimloom.plans.views import ALL_VIEWS
from claimloom.schemas import (
    BRONZE_SCHEMA,
    DOUBLE,
    GOLD_SCHEMA,
    INT,
    TIMESTAMP,
    build_schema,
)
from claimloom.session import run_concurrently
from claimloom.sources.tables import (
    AppendTable,
    table_exists,
    create_empty_df,
    read_table,
    create_single_row_df,
    table_path,
)
from claimloom.streaming.claims import ingest_claims, stream_gold
from claimloom.streaming.events import EventTables, load_events
from claimloom.streaming.runner import await_query
from claimloom.streaming.serving import stream_scores

logger = logging.getLogger(__name__)

# Task counts and durations recorded for each cycle.
CYCLE_SCHEMA = build_schema(
    cycle_ts=TIMESTAMP,
    store_refreshes=INT,
    retrainings=INT,
    feature_seconds=DOUBLE,
    scoring_seconds=DOUBLE,
    loading_seconds=DOUBLE,
    refresh_seconds=DOUBLE,
    training_seconds=DOUBLE,
)


@dataclass(frozen=True)
class Schedule:
    """The online store's refresh interval and lookback, and the daily retraining time in UTC."""

    refresh_every: timedelta = HOUR
    lookback: timedelta = LOOKBACK
    retrain_at: timedelta = RETRAIN_TIME_OF_DAY


@dataclass(frozen=True)
class Platform:
    """Orchestrates all jobs over the claim, request and event sources and any historical data.

    All tables and checkpoints are stored under ``root``, which the named queries can read directly.
    The online store and model registry can be pre-populated; otherwise scoring starts with the
    fallback formula.
    """

    spark: SparkSession
    claims: str
    requests: str
    events: str
    root: str
    earlier_bronze: str | None = None
    earlier_gold: str | None = None
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS
    schedule: Schedule = Schedule()

    def path(self, name: str) -> str:
        """Return the path of one of the platform's tables."""
        return table_path(self.root, name)

    @property
    def cycles(self) -> AppendTable:
        """The run history table, with one ``CYCLE_SCHEMA`` row per completed cycle."""
        return AppendTable(self.spark, self.path("cycles"), CYCLE_SCHEMA)

    def run_cycle(self, now: datetime) -> None:
        """Run all streams concurrently until caught up, then run the tasks due since the last cycle.

        The first cycle begins with a store refresh so that requests are not scored on stale features.
        Every due refresh is run, but only the latest due retraining. A cycle is recorded only on
        completion, so the next call resumes an interrupted one.
        """
        completed = self.cycles.batches()
        refresh_interval = self.schedule.refresh_every
        since = (
            datetime.fromisoformat(self.cycles.note(completed[-1])["now"])
            if completed
            else now - refresh_interval
        )
        if now <= since:
            return
        metrics = Counter(store_refreshes=0, retrainings=0)

        def refresh(*end_times: datetime) -> None:
            if end_times:
                self._refresh(end_times)
                metrics["store_refreshes"] += len(end_times)

        def retrain() -> None:
            for scheduled_time in get_scheduled_times(
                since, now, DAY, self.schedule.retrain_at
            )[-1:]:
                metrics["retrainings"] += self._retrain(scheduled_time)

        if not completed:
            metrics.update(self._side_by_side(refresh_seconds=partial(refresh, since)))
        stream_durations = self._side_by_side(
            feature_seconds=self._build_features,
            scoring_seconds=self._answer_requests,
            loading_seconds=partial(self._load_events, self.events, "events"),
        )
        task_durations = self._side_by_side(
            refresh_seconds=partial(
                refresh, *get_scheduled_times(since, now, refresh_interval)
            ),
            training_seconds=retrain,
        )
        metrics.update(stream_durations | task_durations)
        cycle_df = create_single_row_df(
            self.spark, CYCLE_SCHEMA, cycle_ts=now, **metrics
        )
        self.cycles.append(
            cycle_df, f"{micros(now - EPOCH):020d}", {"now": now.isoformat()}
        )

    def status(self) -> DataFrame:
        """Return the last cycle with row counts, the Production model version and average latency."""
        event_tables = EventTables(self.spark, self.root)
        predictions_df = ScoringOutput(self.spark, self.root).log.read()
        tables = {
            "bronze_rows": self.spark.read.schema(BRONZE_SCHEMA).parquet(
                self.path("bronze_claims")
            ),
            "gold_rows": gold_table(self.spark, self.path("gold_history")).read(),
            "store_rows": OnlineStore(self.spark, self.path("online_features")).read(),
            "predictions": predictions_df,
            "decision_rows": event_tables.events(DECISIONS).read(),
            "outcome_rows": event_tables.events(OUTCOMES).read(),
        }
        versions_df = ModelRegistry(self.spark, self.root).versions()
        is_production = (col("model_name") == MODEL_NAME) & (col("stage") == PRODUCTION)
        metrics = {
            **{name: table.agg(count("*")) for name, table in tables.items()},
            "production_version": versions_df.filter(is_production).agg(
                F.max("version_no")
            ),
            "latency_avg_ms": predictions_df.agg(avg("latency_ms")),
        }
        last_cycle_df = self.cycles.read(self.cycles.batches()[-1])
        return last_cycle_df.withColumns(
            {name: value.scalar() for name, value in metrics.items()}
        )

    def _side_by_side(self, **jobs: Callable[[], None]) -> dict[str, float]:
        """Run the jobs concurrently and return each one's duration in seconds."""

        def time_job(job: Callable[[], None]) -> float:
            start_time = time.monotonic()
            job()
            return time.monotonic() - start_time

        timed_jobs = {name: partial(time_job, job) for name, job in jobs.items()}
        return dict(
            zip(timed_jobs, run_concurrently(self.spark, list(timed_jobs.values())))
        )

    def _build_features(self) -> None:
        bronze = self.path("bronze_claims")
        gold = self.path("gold_history")
        await_query(
            ingest_claims(self.spark, self.claims, bronze, self._checkpoint("bronze"))
        )
        await_query(
            stream_gold(
                self.spark, bronze, gold, self._checkpoint("gold"), self.earlier_bronze
            )
        )

    def _answer_requests(self) -> None:
        store_path = self.path("online_features")
        checkpoint = self._checkpoint("scoring")
        await_query(
            stream_scores(
                self.spark, self.requests, store_path, self.root, self.root, checkpoint
            )
        )
        decisions_path = ScoringOutput(self.spark, self.root).decisions
        if table_exists(self.spark, decisions_path):
            self._load_events(decisions_path, "own_decisions")

    def _load_events(self, source: str, checkpoint_name: str) -> None:
        await_query(
            load_events(
                self.spark, source, self.root, self._checkpoint(checkpoint_name)
            )
        )

    def _refresh(self, end_times: Sequence[datetime]) -> None:
        store = OnlineStore(self.spark, self.path("online_features"))
        lookback = self.schedule.lookback
        gold_df = self._gold(
            lambda path: read_gold(
                self.spark, path, end_times[0] - lookback, end_times[-1]
            )
        )
        store.refresh_each(gold_df, end_times, lookback, ALL_VIEWS)

    def _retrain(self, scheduled_time: datetime) -> bool:
        registry = ModelRegistry(self.spark, self.root)
        training_df = self._gold(partial(read_table, self.spark)).filter(
            col("event_ts") < lit(scheduled_time)
        )
        try:
            train_version(training_df, registry, MODEL_NAME, self.boosting)
        except EmptyTrainingSetError as error:
            logger.warning(
                "The retraining due at %s is skipped: %s", scheduled_time, error
            )
            return False
        registry.promote_highest(MODEL_NAME, scheduled_time)
        return True

    def _gold(self, read: Callable[[str], DataFrame]) -> DataFrame:
        paths = filter(None, (self.path("gold_history"), self.earlier_gold))
        gold_dfs = (
            read(path).select(*GOLD_SCHEMA.names)
            for path in paths
            if table_exists(self.spark, path)
        )
        return reduce(
            DataFrame.unionByName, gold_dfs, create_empty_df(self.spark, GOLD_SCHEMA)
        )

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def get_scheduled_times(
    after: datetime,
    until: datetime,
    period: timedelta,
    offset: timedelta = timedelta(0),
) -> list[datetime]:
    """Return the times in ``(after, until]`` that are ``offset`` past a multiple of ``period``."""
    origin = EPOCH + offset
    period_indices = range(
        (after - origin) // period + 1, (until - origin) // period + 1
    )
    return [origin + index * period for index in period_indices]


def run_platform(
    spark: SparkSession,
    claims: str,
    requests: str,
    events: str,
    root: str,
    now: datetime,
    earlier_bronze: str | None = None,
    earlier_gold: str | None = None,
    refresh_every: timedelta = HOUR,
    lookback: timedelta = LOOKBACK,
    retrain_at: timedelta = RETRAIN_TIME_OF_DAY,
) -> DataFrame:
    """Run one cycle of the whole platform: all streams, then any refresh or retraining due."""
    locations = (claims, requests, events, root, earlier_bronze, earlier_gold)
    platform = Platform(
        spark, *locations, schedule=Schedule(refresh_every, lookback, retrain_at)
    )
    platform.run_cycle(now)
    return platform.cycles.read()
