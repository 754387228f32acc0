"""Maintain the latest version of each claim by upserting duplicate and amended messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from claimloom.plans.claims import parse_claims, with_event_time
from claimloom.sources.tables import UpsertTable, read_repartitioned

# Sort keys for selecting a claim's latest version, in order of precedence.
_VERSION_ORDER = (
    "event_ts",
    "ingest_ts",
    "claim_amount",
    "attachments_count",
    "member_id",
    "provider_id",
    "policy_id",
)
_COLUMNS = (
    "member_id",
    "provider_id",
    "policy_id",
    "claim_amount",
    "attachments_count",
    "event_ts",
    "ingest_ts",
)


def merge_current_claims(
    spark: SparkSession, bronze: str, messages: str, output: str
) -> DataFrame:
    """Upsert claim messages into the current-claims table, bootstrapping it from bronze if needed.

    ``merge_action`` records the source of each row: bronze (kept), a message that superseded
    bronze (updated), or a message for a claim that is not in bronze (inserted).
    """
    table = UpsertTable(spark, output, _merge_versions)
    if not table.exists():
        table.upsert(_versions(read_repartitioned(spark, bronze), "kept"))
    table.upsert(
        _versions(parse_claims(read_repartitioned(spark, messages)), "inserted")
    )
    return table.read()


def _versions(bronze: DataFrame, action: str) -> DataFrame:
    claims_df = with_event_time(bronze).dropna(subset="claim_id")
    return claims_df.select("claim_id", *_COLUMNS, lit(action).alias("merge_action"))


def _merge_versions(versions: DataFrame) -> DataFrame:
    action = col("merge_action")
    latest_df = versions.groupBy("claim_id").agg(
        F.max(struct(*_VERSION_ORDER, (action == "kept").alias("from_bronze"))).alias(
            "winner"
        ),
        bool_and(action == "inserted").alias("is_new"),
    )
    resolved_action = (
        when(col("is_new"), "inserted")
        .when(col("winner.from_bronze"), "kept")
        .otherwise("updated")
    )
    value_cols = [f"winner.{name}" for name in _COLUMNS]
    return latest_df.select(
        "claim_id", *value_cols, resolved_action.alias("merge_action")
    )
