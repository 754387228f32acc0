"""Member and provider activity in 30-minute windows that slide by five minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from claimloom.functions.columns import to_indicator, zero_if_null
from claimloom.functions.time import MINUTE
from claimloom.operators.sliding import SlidingWindows
from claimloom.plans.claims import filter_with_event_time
from claimloom.plans.gold import ENTITY_MEASURES, HORIZON

WINDOWS = SlidingWindows(length=HORIZON, slide=5 * MINUTE)


def window_values() -> dict[str, Column]:
    """Return the per-claim expressions to sum in each window."""
    amount = col("claim_amount")
    return {
        "claims": lit(1),
        "amounts": to_indicator(amount.isNotNull()),
        "amount": amount,
    }


def window_features(entity: str, prefix: str = "") -> dict[str, Column]:
    """Build an entity's feature expressions from the summed ``window_values`` under ``prefix``."""
    if entity not in ENTITY_MEASURES:
        raise ValueError(
            f"The entity must be one of {list(ENTITY_MEASURES)}, not {entity!r}"
        )
    measures = {
        "claim_count": col(f"{prefix}claims"),
        "claim_amount_sum": col(f"{prefix}amount"),
        "claim_amount_avg": try_divide(f"{prefix}amount", f"{prefix}amounts"),
    }
    return {f"{entity}_{name}_30m": measures[name] for name in ENTITY_MEASURES[entity]}


def aggregate_entity_windows(claims: DataFrame, entity: str) -> DataFrame:
    """Aggregate claims per member or provider and non-empty window. Null IDs form one group."""
    values = window_values()
    sums = WINDOWS.sums(filter_with_event_time(claims), f"{entity}_id", values)
    return sums.withColumns(window_features(entity)).drop(*values)


def with_aligned_windows(claims: DataFrame) -> DataFrame:
    """Return one row per claim and containing window, with features over the full window.

    The windows include later claims, which leaks future data. Use for analysis, never training.
    """
    struct_names = {f"{entity}_id": entity for entity in ENTITY_MEASURES}
    features = {
        name: zero_if_null(value)
        for entity in ENTITY_MEASURES
        for name, value in window_features(entity, f"{entity}.").items()
    }
    aligned = WINDOWS.attach(
        filter_with_event_time(claims), struct_names, window_values()
    )
    return aligned.withColumns(features).drop(*struct_names.values())
