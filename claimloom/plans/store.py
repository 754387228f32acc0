"""Online feature store holding the latest values, one row per feature view and entity ID."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from claimloom.functions.time import (
    EPOCH,
    HOUR,
    micros,
    period_number,
    period_start,
    utc_day,
)
from claimloom.operators.latest import max_row_per_key
from claimloom.plans.gold import read_gold
from claimloom.plans.views import (
    ALL_VIEWS,
    MODEL_VIEWS,
    FeatureView,
    with_derived_fields,
)
from claimloom.schemas import DOUBLE, LONG, ONLINE_FEATURES_SCHEMA, STRING, build_schema
from claimloom.sources.tables import (
    RewritableTable,
    UpsertTable,
    read_table,
    staged_by,
    table_path,
)

LOOKBACK = 2 * HOUR

# The store is hash-partitioned by entity ID into this many buckets, with files sorted by ID.
NUM_BUCKETS = 16

# Up to MAX_PUSHED_IDS IDs are pushed down to the Parquet reader for page skipping. Larger sets are
# broadcast, up to MAX_BROADCAST_ID_BYTES; beyond that, the join uses the full store.
MAX_PUSHED_IDS = 1000
MAX_BROADCAST_ID_BYTES = 32 * 2**20
_BYTES_PER_ROW = 32

_KEY_COLUMNS = ("feature_view", "entity_id")

# Amounts keep their full precision until they are served, because they also break ties.
_VALUE_SCHEMA = build_schema(
    claim_count_30m=LONG, claim_amount_sum_30m=DOUBLE, claim_amount_avg_30m=DOUBLE
)
_RECENCY_COLUMNS = ("event_ts", "claim_id", *_VALUE_SCHEMA.names)

# ``seniority`` breaks ties on event time: the row upserted earlier has the higher value.
_MOST_SENIOR, _LEAST_SENIOR = 2**62, -(2**62)


class OnlineStore:
    """A persisted online feature store. A row is only replaced by a strictly newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.table = UpsertTable(
            spark,
            path,
            _get_latest_candidates,
            partition_by="bucket",
            sort_by=["entity_id"],
        )

    def seed(self, features: DataFrame) -> None:
        """Seed the store with ``schemas.ONLINE_FEATURES_SCHEMA`` rows, e.g. from another store."""
        values = [col(field.name).cast(field.dataType) for field in _VALUE_SCHEMA]
        tiebreakers = {
            "claim_id": lit(None).cast(STRING),
            "seniority": lit(_MOST_SENIOR),
        }
        self.table.upsert(
            features.select(*_KEY_COLUMNS, "event_ts", *values).withColumns(tiebreakers)
        )

    def offer(
        self, gold: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
    ) -> None:
        """Upsert each entity's latest row. Multiple calls act as one batch, regardless of order."""
        self.table.upsert(
            _build_upsert_candidates(gold, views).withColumn(
                "seniority", lit(_LEAST_SENIOR)
            )
        )

    def refresh(
        self,
        gold: DataFrame,
        end: datetime,
        lookback: timedelta = LOOKBACK,
        views: Sequence[FeatureView] = MODEL_VIEWS,
    ) -> None:
        """Upsert the views' feature values from ``end - lookback`` to ``end``, inclusive."""
        for view in views:
            view.check(gold)
        candidates = _build_upsert_candidates(
            gold, views, lit(end - lookback), lit(end)
        )
        self.table.upsert(
            candidates.withColumn("seniority", lit(-micros(end - EPOCH)).cast(LONG))
        )

    def refresh_each(
        self,
        gold: DataFrame,
        end_times: Sequence[datetime],
        lookback: timedelta = LOOKBACK,
        views: Sequence[FeatureView] = MODEL_VIEWS,
    ) -> None:
        """Refresh at each of ``end_times`` in order, reading gold and deriving features once."""
        if len(end_times) == 1:
            self.refresh(gold, end_times[0], lookback, views)
            return
        time_range = lit(min(end_times) - lookback), lit(max(end_times))
        features, views = with_derived_fields(gold, views, *time_range)
        with_hour = features.withColumn("hour", period_number("event_ts", HOUR))
        with staged_by(with_hour, "hour", self.table.base.folder) as staged:
            for end in end_times:
                first_hour, last_hour = (
                    (ts - EPOCH) // HOUR for ts in (end - lookback, end)
                )
                self.refresh(
                    staged.filter(staged.hour.between(first_hour, last_hour)),
                    end,
                    lookback,
                    views,
                )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current feature rows. ``prefilter`` can select entity IDs before the merge.

        Also supports a plain Parquet table matching ``schemas.ONLINE_FEATURES_SCHEMA``.
        """
        if self.table.exists():
            return _to_online_schema(self.table.read(prefilter))
        return _to_online_schema(
            prefilter(
                read_table(self.spark, self.path).withColumn("bucket", _bucket_id())
            )
        )

    def read_for(
        self, requests: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
    ) -> DataFrame:
        """Read a superset of the requested entities' rows. Cost scales with the number of IDs."""
        keys = array(*[view.key for view in views])
        ids = requests.select(explode(keys).alias("entity_id")).dropna()
        size = F.sum(octet_length("entity_id") + _BYTES_PER_ROW)
        id_count, id_bytes = ids.agg(count("*"), coalesce(size, lit(0))).first()
        if id_bytes > MAX_BROADCAST_ID_BYTES:
            return self.read()
        if id_count > MAX_PUSHED_IDS:
            return self.read(
                lambda rows: rows.join(broadcast(ids), "entity_id", "left_semi")
            )
        buckets, entity_ids = ids.agg(
            collect_set(_bucket_id()), collect_set("entity_id")
        ).first()
        predicate = col("bucket").isin(buckets) & col("entity_id").isin(entity_ids)
        return self.read(lambda rows: rows.filter(predicate))


def load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the online store from a directory of tables."""
    return OnlineStore(spark, table_path(data_dir, "online_features")).read()


def seed_store(spark: SparkSession, features: str, store: str) -> None:
    """Initialize an online store from a table of feature values."""
    OnlineStore(spark, store).seed(OnlineStore(spark, features).read())


def refresh_store(
    spark: SparkSession,
    gold: str,
    store: str,
    end: datetime,
    lookback: timedelta = LOOKBACK,
    with_policies: bool = False,
) -> DataFrame:
    """Upsert the latest gold features in the lookback window into the online store (hourly job)."""
    online_store = OnlineStore(spark, store)
    views = ALL_VIEWS if with_policies else MODEL_VIEWS
    online_store.refresh(
        read_gold(spark, gold, end - lookback, end), end, lookback, views
    )
    return online_store.read()


def snapshot_views(
    spark: SparkSession, gold: str, output: str, end: datetime
) -> DataFrame:
    """Write the member, provider and policy features as of ``end``, partitioned by view."""
    history = read_table(spark, gold)
    for view in ALL_VIEWS:
        view.check(history)
    candidates = _build_upsert_candidates(
        history.filter(col("event_ts") <= lit(end)), ALL_VIEWS
    )
    table = RewritableTable(spark, output, partition_by="feature_view")
    table.replace(
        _to_online_schema(max_row_per_key(candidates, _KEY_COLUMNS, _RECENCY_COLUMNS))
    )
    return table.read()


def build_hourly_snapshots(
    gold: DataFrame,
    lookback: timedelta = LOOKBACK,
    views: Sequence[FeatureView] = MODEL_VIEWS,
) -> DataFrame:
    """Return the rows a refresh would have upserted at each hour boundary (``snapshot_ts``)."""
    event_ts = col("event_ts")
    hours = sequence(
        period_number(event_ts, HOUR), period_number(event_ts + lit(lookback), HOUR)
    )
    candidates = (
        _build_upsert_candidates(gold, views)
        .withColumn("hour", explode(hours))
        .withColumn("snapshot_ts", period_start(col("hour"), HOUR))
        .filter(col("snapshot_ts") >= event_ts)
    )
    latest = max_row_per_key(
        candidates, ["snapshot_ts", *_KEY_COLUMNS], _RECENCY_COLUMNS
    )
    return _to_online_schema(latest, "snapshot_ts")


def backfill_snapshots(
    spark: SparkSession, gold: str, output: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Write all hourly snapshots of gold to partitions like ``snapshot_hour=2025-06-30T12``."""
    snapshots = build_hourly_snapshots(read_table(spark, gold), lookback)
    table = RewritableTable(spark, output, partition_by="snapshot_hour")
    hour_of_day = pmod(period_number("snapshot_ts", HOUR), lit(24))
    partition_value = concat(
        utc_day("snapshot_ts"), lit("T"), lpad(hour_of_day, 2, "0")
    )
    table.replace(snapshots.withColumn("snapshot_hour", partition_value))
    return table.read()


def _build_upsert_candidates(
    gold: DataFrame, views: Sequence[FeatureView], *time_range: Column
) -> DataFrame:
    """Union the views' histories in the store's schema, filling missing fields with null."""

    def build_view_candidates(view: FeatureView) -> DataFrame:
        sources = dict(zip(view.fields.names, map(col, view.columns)))
        history = (
            view.history_between(gold, *time_range)
            if time_range
            else view.history(gold)
        )
        return history.select(
            lit(view.name).alias("feature_view"),
            col(view.key).alias("entity_id"),
            "event_ts",
            "claim_id",
            *[
                sources.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in _VALUE_SCHEMA
            ],
        )

    return reduce(DataFrame.unionByName, map(build_view_candidates, views))


def _get_latest_candidates(offers: DataFrame) -> DataFrame:
    # The aggregate sorts by its keys, and a hash sorts faster than strings with a common prefix.
    hashed = offers.withColumn("_hash", xxhash64(*_KEY_COLUMNS))
    order_by = ["event_ts", "seniority", "claim_id", *_VALUE_SCHEMA.names]
    latest = max_row_per_key(hashed, ["_hash", *_KEY_COLUMNS], order_by).drop("_hash")
    return latest.withColumn("bucket", _bucket_id())


def _bucket_id() -> Column:
    return pmod(xxhash64("entity_id"), NUM_BUCKETS).cast("int")


def _to_online_schema(rows: DataFrame, *leading_columns: str) -> DataFrame:
    return rows.select(
        *leading_columns,
        *[col(f.name).cast(f.dataType) for f in ONLINE_FEATURES_SCHEMA],
    )
