"""Feature views: the gold features served for each entity and their time to live (TTL)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.types import StructType

from claimloom.functions.time import HOUR, micros, seconds_between
from claimloom.operators.asof import asof_join
from claimloom.plans.behaviour import with_policy_activity
from claimloom.plans.gold import HORIZON, between
from claimloom.schemas import FLOAT, LONG, build_schema


@dataclass(frozen=True)
class FeatureView:
    """The features served for an entity and their TTL (``lifetime``).

    Gold stores each field prefixed with the entity name. A view whose fields are not in gold sets
    source columns (``derived_from``), a transform (``derive``) and a lookback (``looks_back``).
    """

    entity: str
    fields: StructType
    lifetime: timedelta = HOUR
    derived_from: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    looks_back: timedelta = timedelta(0)

    @property
    def name(self) -> str:
        """The view's name in the online store."""
        return f"{self.entity}_features"

    @property
    def key(self) -> str:
        """The entity's ID column, used as the join key."""
        return f"{self.entity}_id"

    @property
    def columns(self) -> list[str]:
        """The feature column names in gold and on enriched requests."""
        return [f"{self.entity}_{field}" for field in self.fields.names]

    @property
    def time_column(self) -> str:
        """The name of the feature timestamp column on enriched requests."""
        return f"{self.entity}_event_ts"

    @property
    def recency(self) -> list[str]:
        """The sort columns that order an entity's rows deterministically, oldest first."""
        return ["event_ts", "claim_id", *self.columns]

    def check(self, gold: DataFrame) -> None:
        """Raise ``ValueError`` if gold is missing a required column."""
        required = [
            self.key,
            "event_ts",
            "claim_id",
            *(self.derived_from or self.columns),
        ]
        if missing := [name for name in required if name not in gold.columns]:
            raise ValueError(
                f"View {self.name} needs columns that gold lacks: {missing}"
            )

    def history(self, gold: DataFrame) -> DataFrame:
        """Return the full feature history as the entity key and the ``recency`` columns."""
        self.check(gold)
        df = gold.filter(col(self.key).isNotNull() & col("event_ts").isNotNull())
        return (self.derive(df) if self.derive else df).select(self.key, *self.recency)

    def history_between(self, gold: DataFrame, start: Column, end: Column) -> DataFrame:
        """Return the ``history`` in ``[start, end]``, reading only that range and its lookback."""
        with_lookback = between(gold, start - lit(self.looks_back), end)
        return self.history(with_lookback).filter(col("event_ts") >= start)

    def stored(self, store: DataFrame) -> DataFrame:
        """Return the view's online store rows, with columns renamed for joining to requests."""
        df = store.filter(col("feature_view") == self.name)
        return df.select("entity_id", "event_ts", *self.fields.names).toDF(
            self.key, self.time_column, *self.columns
        )

    def is_expired(self, now: Column) -> Column:
        """Return whether the joined features are older than the TTL, or null if none matched."""
        return seconds_between(self.time_column, now) > self.lifetime.total_seconds()


MEMBER_VIEW = FeatureView(
    "member",
    build_schema(
        claim_count_30m=LONG, claim_amount_sum_30m=FLOAT, claim_amount_avg_30m=FLOAT
    ),
)
PROVIDER_VIEW = FeatureView(
    "provider", build_schema(claim_count_30m=LONG, claim_amount_avg_30m=FLOAT)
)
POLICY_VIEW = FeatureView(
    "policy",
    build_schema(claim_count_30m=LONG, claim_amount_sum_30m=FLOAT),
    derived_from=("claim_amount",),
    derive=with_policy_activity,
    looks_back=HORIZON,
)

MODEL_VIEWS = (MEMBER_VIEW, PROVIDER_VIEW)
ALL_VIEWS = (*MODEL_VIEWS, POLICY_VIEW)


def with_derived_fields(
    gold: DataFrame, views: Sequence[FeatureView], start: Column, end: Column
) -> tuple[DataFrame, list[FeatureView]]:
    """Return all views' features in ``[start, end]`` and non-derived views that read them."""
    for view in views:
        view.check(gold)
    df = between(gold, start - lit(max(view.looks_back for view in views)), end)
    for view in views:
        df = view.derive(df) if view.derive else df
    columns = dict.fromkeys(
        name for view in views for name in (view.key, *view.recency)
    )
    precomputed_views = [
        replace(view, derived_from=(), derive=None, looks_back=timedelta(0))
        for view in views
    ]
    return df.filter(col("event_ts") >= start).select(*columns), precomputed_views


def with_stored_features(
    requests: DataFrame, store: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
) -> DataFrame:
    """Left-join each view's online features, ignoring the TTL. Unknown IDs get nulls."""
    for view in views:
        requests = requests.join(view.stored(store), view.key, "left")
    return requests


def with_fresh_features(
    requests: DataFrame, store: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
) -> DataFrame:
    """Join online features, null those expired at request time, and add a status per view."""
    enriched = with_stored_features(requests, store, views)
    for view in views:
        expired = view.is_expired(col("received_ts"))
        status = when(expired, "expired").when(~expired, "present").otherwise("missing")
        fresh_features = {name: when(~expired, col(name)) for name in view.columns}
        enriched = enriched.withColumns(
            {f"{view.entity}_status": status, **fresh_features}
        )
    return enriched


def with_historical_features(
    requests: DataFrame,
    gold: DataFrame,
    views: Sequence[FeatureView] = MODEL_VIEWS,
    time_col: str = "received_ts",
) -> DataFrame:
    """Point-in-time join each request to the latest gold features within the TTL.

    Only the time range of gold that could contribute to a match is read.
    """
    min_micros, max_micros = requests.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    for view in views:
        bounds = ((min_micros or 0) - micros(view.lifetime), max_micros or 0)
        history = view.history_between(
            gold, *(timestamp_micros(lit(ts)) for ts in bounds)
        )
        matched = asof_join(
            requests, history, view.key, time_col, view.recency, "_match", view.lifetime
        )
        feature_columns = {name: col("_match")[name] for name in view.columns}
        feature_columns[view.time_column] = col("_match.event_ts")
        requests = matched.withColumns(feature_columns).drop("_match")
    return requests
