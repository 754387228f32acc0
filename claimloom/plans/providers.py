"""Derive provider risk, rankings and fraud rings from claim outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from claimloom.functions.columns import to_indicator, zero_if_null
from claimloom.functions.risk import DECLINE, is_adverse, smoothed_rate
from claimloom.operators.asof import asof_join
from claimloom.operators.components import component_roots
from claimloom.operators.joins import join_aggregate
from claimloom.operators.ordering import Ordering, build_time_ordering
from claimloom.operators.running import (
    ALL_ROWS,
    PRECEDING_ROWS,
    maximum,
    with_running_aggregates,
    total,
)
from claimloom.plans.outcomes import drop_missing_claim_ids, join_decisions_to_outcomes
from claimloom.session import checkpoint_to_shared_folder

FRAUD = "FRAUD_CONFIRMED"

_COUNT_COLUMNS = ("settled_claims", "adverse_claims")


def build_scorecard(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize each provider's volume, declines and payouts, ranked by smoothed fraud rate."""
    providers = checkpoint_to_shared_folder(
        join_decisions_to_outcomes(decisions, outcomes, "provider_id")
        .filter(col("provider_id") != "")
        .groupBy("provider_id")
        .agg(
            count("*").alias("claims"),
            count_if(col("decision") == DECLINE).alias("declined"),
            count("outcome").alias("settled"),
            count_if(col("outcome") == FRAUD).alias("frauds"),
            zero_if_null(F.sum("payout_amount")).alias("payout_sum"),
        )
        .withColumn("fraud_rate", smoothed_rate(col("frauds"), col("settled")))
    )
    counts = {"_no_worse": total(lit(1)), "_providers": total(lit(1), ALL_ROWS)}
    ranked = with_running_aggregates(
        providers, Ordering.sample(providers, [], col("fraud_rate")), counts
    )
    rank = col("_providers") - col("_no_worse") + 1
    return ranked.withColumn("fraud_rank", rank).drop(*counts)


def with_outcome_risk(
    requests: DataFrame, decisions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Add the provider's settled and adverse claim counts and risk as of just before each request.

    Outcomes are converted to count deltas, unioned with the requests and summed in time order.
    This avoids joining each request to its provider's full claim history.
    """
    valid_decisions = drop_missing_claim_ids(decisions).filter(col("provider_id") != "")
    claim_providers = checkpoint_to_shared_folder(
        valid_decisions.select("claim_id", "provider_id").distinct()
    )
    deltas = checkpoint_to_shared_folder(_compute_outcome_deltas(outcomes))
    high_fanout_claims = checkpoint_to_shared_folder(
        _find_high_fanout_claims(claim_providers, deltas, requests.count())
    )
    has_high_fanout = not high_fanout_claims.isEmpty()
    low_fanout_deltas = (
        deltas.join(high_fanout_claims, "claim_id", "left_anti")
        if has_high_fanout
        else deltas
    )

    provider_deltas = low_fanout_deltas.join(claim_providers, "claim_id").select(
        "provider_id", "ts", *_COUNT_COLUMNS
    )
    timeline = requests.withColumns(
        {"ts": col("received_ts"), "_asks": lit(True)}
    ).unionByName(
        checkpoint_to_shared_folder(provider_deltas), allowMissingColumns=True
    )
    running_counts = {name: total(col(name), PRECEDING_ROWS) for name in _COUNT_COLUMNS}
    enriched = with_running_aggregates(
        timeline, build_time_ordering(timeline, "provider_id", "ts"), running_counts
    ).filter("_asks")
    if has_high_fanout:
        high_fanout_counts = _count_outcomes_by_lookup(
            requests,
            claim_providers.join(high_fanout_claims, "claim_id"),
            deltas.join(high_fanout_claims, "claim_id"),
        )
        combined_counts = {
            name: zero_if_null(name) + zero_if_null(col("more")[name])
            for name in _COUNT_COLUMNS
        }
        enriched = enriched.join(high_fanout_counts, "request_id", "left").withColumns(
            combined_counts
        )
    risk = smoothed_rate(col("adverse_claims"), col("settled_claims"))
    return enriched.fillna(0, _COUNT_COLUMNS).select(
        *requests.columns, *_COUNT_COLUMNS, risk.alias("provider_risk")
    )


def _compute_outcome_deltas(outcomes: DataFrame) -> DataFrame:
    """Return count deltas for each time a claim is first settled, turns adverse or reverts to paid."""
    valid_outcomes = drop_missing_claim_ids(outcomes)
    states = (
        valid_outcomes.groupBy("ts", "claim_id")
        .agg(F.max("outcome").alias("outcome"))
        .select("claim_id", "ts", to_indicator(is_adverse()).alias("adverse"))
    )
    previous_state = {"before": maximum(struct("ts", "adverse"), PRECEDING_ROWS)}
    deltas = with_running_aggregates(
        states, build_time_ordering(valid_outcomes, "claim_id", "ts"), previous_state
    ).select(
        *states.columns,
        to_indicator(col("before").isNull()).alias("settled_claims"),
        (col("adverse") - zero_if_null("before.adverse")).alias("adverse_claims"),
    )
    return deltas.filter("settled_claims != 0 OR adverse_claims != 0")


def _find_high_fanout_claims(
    claim_providers: DataFrame, deltas: DataFrame, request_count: int
) -> DataFrame:
    """Find claims, such as placeholder IDs, with both many providers and many reversals.

    Joining such a claim's deltas to its providers would produce more rows than there are requests.
    """
    provider_counts, delta_counts = (
        df.groupBy("claim_id").agg(count("*").alias(name)).filter(col(name) > 1)
        for name, df in {"providers": claim_providers, "turns": deltas}.items()
    )
    is_high_fanout = col("providers") > request_count / col("turns")
    return (
        provider_counts.join(delta_counts, "claim_id")
        .filter(is_high_fanout)
        .select("claim_id")
    )


def _count_outcomes_by_lookup(
    requests: DataFrame, claim_providers: DataFrame, deltas: DataFrame
) -> DataFrame:
    """As-of join requests to a small set of claims, returning settled and adverse counts in ``more``."""
    as_of_ts = timestamp_micros(unix_micros("received_ts") - 1).alias("just_before")
    request_claims = requests.select("request_id", "provider_id", as_of_ts).join(
        claim_providers, "provider_id"
    )
    claim_states = asof_join(
        request_claims, deltas, "claim_id", "just_before", ["ts", "adverse"], "state"
    )
    counts = struct(
        count("state").alias("settled_claims"),
        F.sum("state.adverse").alias("adverse_claims"),
    )
    return claim_states.groupBy("request_id").agg(counts.alias("more"))


def find_fraud_rings(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Group the members and providers of confirmed fraud claims into rings (connected components).

    Members only act as links between providers, so components are computed on the much smaller
    provider graph. Each member is then assigned the ring of its lowest provider ID.
    """
    fraud_claim_ids = (
        drop_missing_claim_ids(outcomes)
        .filter(col("outcome") == FRAUD)
        .select("claim_id")
        .distinct()
    )
    valid_decisions = decisions.filter(
        (col("member_id") != "") & (col("provider_id") != "")
    )
    fraud_decisions = join_aggregate(
        valid_decisions, fraud_claim_ids, ["claim_id"], "left_semi"
    )
    edges = checkpoint_to_shared_folder(
        fraud_decisions.select("member_id", "provider_id").distinct()
    )

    member_nodes = edges.groupBy("member_id").agg(F.min("provider_id").alias("node"))
    roots = component_roots(
        join_aggregate(edges, member_nodes, ["member_id"]), "provider_id", "node"
    )
    members = member_nodes.select(lit("member"), "member_id", "node")
    providers = edges.select(
        lit("provider"), "provider_id", col("provider_id").alias("node")
    )
    entities = checkpoint_to_shared_folder(
        members.union(providers.distinct())
        .toDF("entity_type", "entity_id", "node")
        .join(roots, "node", "left")
        .select("entity_type", "entity_id", coalesce("root", "node").alias("ring_id"))
    )
    ring_sizes = entities.groupBy("ring_id").agg(
        count_if(col("entity_type") == "member").alias("ring_members"),
        count_if(col("entity_type") == "provider").alias("ring_providers"),
    )
    entities_with_sizes = join_aggregate(entities, ring_sizes, ["ring_id"])
    return entities_with_sizes.select(
        *entities.columns, "ring_members", "ring_providers"
    )
