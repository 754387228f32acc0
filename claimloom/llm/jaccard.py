"""Cluster near duplicates with an exact Jaccard similarity join on word shingles.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Each set is sorted with its rarest shingles first, so similar sets share a shingle in
their short prefixes. Sets are joined on prefix shingles, candidate pairs are pruned by length,
position and suffix, and each remaining pair is verified once.

A large cluster would still produce a quadratic number of pairs. For hot keys (prefix shingles
shared by many sets), each set is therefore first compared with a single pivot. The join then
skips pairs that are already connected, since they cannot change any component.
"""

from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftleft,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from claimloom.llm.runtime import (
    choose_group_count,
    materialize,
    prepare_workers,
    with_lookup_columns,
)
from claimloom.llm.shingles import SHINGLE_BITS, shared_shingles, shingle_count
from claimloom.llm.texts import iter_lists
from claimloom.operators.components import component_roots
from claimloom.operators.joins import join_aggregate

# A prefix shingle is a hot key if it would produce more than this many candidate pairs per set.
_CROWDED = 16
_SUFFIX_DEPTH = 2
_MIN_SHINGLES_PER_FILE = 100_000
_MAX_SHINGLES_PER_FILE = 10_000_000


class NearDuplicates(NamedTuple):
    """``documents`` holds the input rows with ``n_shingles`` and ``component_id`` added.

    ``links`` holds ``(doc_id, other_id, jaccard)`` for verified pairs of distinct texts, each
    identified by its minimum id. These edges are sufficient to connect every component.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75
) -> NearDuplicates:
    """Link rows whose shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    Shingles are ``width`` words from ``text``, split on ASCII whitespace with A-Z lowercased. A
    shorter text is one shingle. ``component_id`` is the minimum ``doc_id`` in the row's connected
    component, including its own. Null or blank text has no shingles and no links.

    Every row is kept. Rows with a duplicate or null id are compared like any other; a component
    in which every id is null has a null ``component_id``.
    """
    text_hash = unhex(sha2("text", 256))
    texts = _deduplicate_texts(docs, width, threshold_pct, text_hash.alias("key"))
    num_files = _file_count(texts)
    links, roots = _find_links_and_components(
        _build_sorted_token_sets(texts, width, threshold_pct, num_files),
        threshold_pct,
        num_files,
    )
    component_lookup = texts.join(
        _find_duplicate_nodes(texts, roots), "node", "left"
    ).select("key", "size", coalesce("component_id", "first_id").alias("component_id"))
    documents = with_lookup_columns(
        docs,
        text_hash,
        component_lookup,
        lambda entry: {
            "n_shingles": coalesce(entry["size"], lit(0)),
            "component_id": coalesce(entry["component_id"], "doc_id"),
        },
    )
    for side, id_column in (("left", "doc_id"), ("right", "other_id")):
        ids = texts.select(col("node").alias(side), col("first_id").alias(id_column))
        links = links.join(ids, side)
    return NearDuplicates(documents, links.select("doc_id", "other_id", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per component, and all null or blank text rows."""
    other_columns = min_by(struct(docs.drop("text")["*"]), _nulls_last("doc_id"))
    texts = _deduplicate_texts(docs, width, threshold_pct, other_columns.alias("rest"))
    num_files = _file_count(texts)
    _, roots = _find_links_and_components(
        _build_sorted_token_sets(texts, width, threshold_pct, num_files),
        threshold_pct,
        num_files,
    )
    duplicates = materialize(
        _find_duplicate_nodes(texts, roots).select("node"), num_files
    )
    canonical_docs = texts.join(duplicates, "node", "left_anti").select(
        "text", "rest.*"
    )
    return docs.filter(col("text").isNull() | ~col("text").rlike(r"\S")).unionByName(
        canonical_docs
    )


def _deduplicate_texts(
    docs: DataFrame, width: int, threshold_pct: int, extra_agg: Column
) -> DataFrame:
    """Return each distinct non-blank text with a ``node`` id, minimum doc id and shingle count."""
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    prepare_workers(docs.sparkSession)
    return materialize(
        docs.groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), extra_agg)
        .withColumn("size", shingle_count("text", width))
        .withColumn("node", monotonically_increasing_id())
    ).filter(col("size") > 0)


def _file_count(texts: DataFrame) -> int:
    """Choose the file count for each of the join's dozens of narrow intermediate tables.

    With one file per shuffle partition, small-file overhead would exceed the row processing cost.
    """
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    return choose_group_count(
        texts.sparkSession,
        total_shingles,
        _MIN_SHINGLES_PER_FILE,
        _MAX_SHINGLES_PER_FILE,
    )


def _find_duplicate_nodes(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for linked texts, except each component's canonical one."""
    linked = roots.select(
        explode(array("node", "root")).alias("node"), "root"
    ).distinct()
    members = linked.join(texts.select("node", "first_id"), "node")
    sort_key = struct(_nulls_last("first_id").alias("id"), "node")
    canonical_nodes = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return (
        join_aggregate(members, canonical_nodes, ["root"])
        .filter(col("node") != col("leader.node"))
        .select("node", col("leader.id.first_id").alias("component_id"))
    )


def _nulls_last(name: str) -> Column:
    return struct(col(name).isNull(), name)


def _build_sorted_token_sets(
    texts: DataFrame, width: int, threshold_pct: int, num_files: int
) -> DataFrame:
    """Return ``(node, size, tokens)`` for sets with enough shared shingles to meet the threshold.

    A token is a shingle with its log-scaled document frequency in the high bits, so rare
    shingles sort first. Shingles unique to one set would sort before all others and never
    match, so they are only counted in ``size``.
    """
    shingles = materialize(shared_shingles(texts, width))
    log_frequency = least(floor(4 * log2(F.count("*"))), lit(127))
    frequencies = shingles.groupBy("shingle").agg(log_frequency.alias("rarity"))
    token = shiftleft("rarity", SHINGLE_BITS) + col("shingle")
    return materialize(
        join_aggregate(shingles, frequencies, ["shingle"])
        .groupBy("node")
        .agg(sort_array(collect_list(token)).alias("tokens"))
        .join(texts.select("node", "size"), "node")
        .filter(F.size("tokens").cast("long") * 100 >= col("size") * threshold_pct),
        num_files,
    )


def _build_prefix_postings(token_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build one posting per token in each set's prefix. Each set starts in its own ``group``.

    ``rest`` counts the tokens after this one. ``reach`` combines the length and positional
    filters: it is the largest set size that can still match if this is the first common token.
    """
    size, num_tokens = col("size"), F.size("tokens")
    prefix_length = num_tokens - ceil(size * threshold_pct / 100).cast("int") + 1
    suffix_length = (num_tokens - col("position") - 1).cast("long")
    prefix = posexplode(F.slice("tokens", 1, prefix_length)).alias("position", "token")
    return token_sets.select("*", prefix).select(
        "token",
        "node",
        "size",
        suffix_length.alias("rest"),
        (
            floor((suffix_length + 1) * (100 + threshold_pct) / threshold_pct) - size
        ).alias("reach"),
        col("node").alias("group"),
    )


def _find_links_and_components(
    token_sets: DataFrame, threshold_pct: int, num_files: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the ``(node, root)`` mapping of their connected components."""
    postings = _get_active_postings(
        _build_prefix_postings(token_sets, threshold_pct), 0, num_files
    )
    verified: list[DataFrame] = []
    merges: list[DataFrame] = []
    candidate_counts: list[int] = []
    for iteration in count(1):
        hot_postings = postings.filter(col("pairs_per_set") > _CROWDED)
        candidate_count_expr = approx_count_distinct(
            when(_is_pivot_candidate(), col("node"))
        )
        num_hot, num_candidates = hot_postings.agg(
            F.count("*"), candidate_count_expr
        ).first()
        # Pivots are only an optimization. Once few pivot candidates remain, or two iterations fail
        # to halve their count, fall back to the prefix join.
        has_stalled = (
            len(candidate_counts) >= 2 and num_candidates > candidate_counts[-2] / 2
        )
        if (
            not num_hot
            or (candidate_counts and num_candidates <= _CROWDED)
            or has_stalled
        ):
            break
        candidate_counts.append(num_candidates)
        verified.append(
            _verify_pairs(
                _pivot_candidate_pairs(hot_postings),
                verified,
                token_sets,
                threshold_pct,
                num_files,
            )
        )
        linked_pairs = verified[-1].filter("linked")
        merges.append(
            component_roots(linked_pairs, "left_group", "right_group", num_files)
        )
        regrouped = postings.join(
            merges[-1].withColumnRenamed("node", "group"), "group", "left"
        )
        regrouped = regrouped.withColumn("group", coalesce("root", "group"))
        postings = _get_active_postings(regrouped, iteration, num_files)

    verified.append(
        _verify_pairs(
            _prefix_candidate_pairs(postings, threshold_pct),
            verified,
            token_sets,
            threshold_pct,
            num_files,
        )
    )
    final_edges = (
        verified[-1]
        .filter("linked")
        .select("left_group", "right_group")
        .toDF("node", "root")
    )
    roots = component_roots(
        reduce(DataFrame.unionByName, merges, final_edges), "node", "root", num_files
    )
    return reduce(DataFrame.unionByName, verified).filter("linked"), roots


def _get_active_postings(
    postings: DataFrame, iteration: int, num_files: int
) -> DataFrame:
    """Return postings for tokens that can still link two groups, with each token's pivot.

    The first pivot is the set in which the token appears earliest, which tends to be the original
    in a group of edited copies. Later pivots are chosen by hash.
    """
    postings = postings.select("token", "node", "size", "rest", "reach", "group")
    priority = (
        xxhash64("node", lit(iteration)) if iteration else col("reach") / col("size")
    )
    candidate = struct(priority.alias("merit"), "node", "size", "reach", "group")
    group_stats = postings.groupBy("token", "group").agg(
        F.count("*").cast("double").alias("sets"),
        F.max(when(_is_in_index_prefix(), candidate)).alias("pivot"),
    )
    num_sets = F.sum("sets")
    token_stats = (
        group_stats.groupBy("token")
        .agg(
            F.count("*").alias("groups"),
            ((num_sets - F.sum(col("sets") ** 2) / num_sets) / 2).alias(
                "pairs_per_set"
            ),
            F.max("pivot").alias("pivot"),
        )
        .filter((col("groups") > 1) & col("pivot").isNotNull())
    )
    return materialize(
        join_aggregate(postings, token_stats.drop("groups"), ["token"]), num_files
    )


def _is_in_index_prefix() -> Column:
    """Check whether a posting is in the shorter prefix that suffices for a pair's smaller set."""
    return col("reach") >= col("size")


def _is_pivot_candidate() -> Column:
    pivot = col("pivot")
    size_filter = (pivot["reach"] >= col("size")) & (col("reach") >= pivot["size"])
    return size_filter & (pivot["group"] != col("group"))


def _pivot_candidate_pairs(hot_postings: DataFrame) -> DataFrame:
    """Generate at most one pair per set, using the pivot of its hottest token."""
    pivot = col("pivot")
    source_set = struct("size", "node", "group")
    pivot_set = struct(*(pivot[name].alias(name) for name in ("size", "node", "group")))
    pivot_pairs = (
        hot_postings.filter(_is_pivot_candidate())
        .groupBy(source_set.alias("own"))
        .agg(
            F.max(struct("pairs_per_set", pivot_set.alias("other")))["other"].alias(
                "other"
            )
        )
    )
    left = least("own", "other")
    right = greatest("own", "other")
    return pivot_pairs.select(
        left["node"].alias("left"),
        right["node"].alias("right"),
        left["group"].alias("left_group"),
        right["group"].alias("right_group"),
        (left["size"] + right["size"]).alias("sizes"),
        lit(0).cast("long").alias("common"),
        left["size"].alias("left_rest"),
        right["size"].alias("right_rest"),
    ).distinct()


def _prefix_candidate_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all cross-group pairs that pass the prefix, length and positional filters.

    Postings are joined to group aggregates first, then to individual sets in other groups only.
    Each pair includes its ``common`` prefix token count and the remaining suffix lengths.
    """

    def alias_columns(df: DataFrame, side: str) -> DataFrame:
        renamed = (
            col(c).alias(f"{side}_{c}") for c in ("size", "rest", "reach", "group")
        )
        return df.select("token", col("node").alias(side), *renamed)

    index_side = alias_columns(postings.filter(_is_in_index_prefix()), "left")
    probe_side = alias_columns(postings, "right")
    group_bounds = index_side.groupBy("token", "left_group").agg(
        F.min("left_size").alias("left_size"), F.max("left_reach").alias("left_reach")
    )
    left_size = col("left_size")
    right_size = col("right_size")
    size_filter = (left_size <= least(right_size, "right_reach")) & (
        right_size <= col("left_reach")
    )
    probes = (
        probe_side.join(group_bounds, "token")
        .filter(size_filter & (col("left_group") != col("right_group")))
        .drop("left_size", "left_reach")
    )
    return (
        join_aggregate(probes, index_side, ["token", "left_group"])
        .filter(size_filter & ((left_size < right_size) | (col("left") < col("right"))))
        .withColumn("sizes", left_size + right_size)
        .groupBy("left", "right", "left_group", "right_group", "sizes")
        .agg(
            F.count("*").alias("common"),
            F.min("left_rest").alias("left_rest"),
            F.min("right_rest").alias("right_rest"),
        )
        .filter(
            col("common") + least("left_rest", "right_rest")
            >= _required_overlap(threshold_pct)
        )
    )


def _verify_pairs(
    pairs: DataFrame,
    previous_results: list[DataFrame],
    token_sets: DataFrame,
    threshold_pct: int,
    num_files: int,
) -> DataFrame:
    """Compute the ``linked`` flag for each pair not already rejected in ``previous_results``."""
    for previous_df in previous_results:
        pairs = pairs.join(
            previous_df.filter(~col("linked")), ["left", "right"], "left_anti"
        )
    for side in ("left", "right"):
        suffix_length = least(col(f"{side}_rest"), F.size("tokens")).cast("int")
        pairs = (
            pairs.join(token_sets.select(col("node").alias(side), "tokens"), side)
            .withColumn(
                f"{side}_suffix",
                F.slice("tokens", F.size("tokens") - suffix_length + 1, suffix_length),
            )
            .drop("tokens")
        )
    min_suffix_overlap = _required_overlap(threshold_pct) - col("common")
    suffix_overlap = arrow_udf(_suffix_overlaps, "long")(
        "left_suffix", "right_suffix", min_suffix_overlap
    )
    overlap = col("overlap")
    return materialize(
        pairs.withColumn("overlap", col("common") + suffix_overlap).select(
            "left",
            "right",
            "left_group",
            "right_group",
            overlap.isNotNull().alias("linked"),
            (overlap / (col("sizes") - overlap)).alias("jaccard"),
        ),
        num_files,
    )


def _required_overlap(threshold_pct: int) -> Column:
    return ceil(col("sizes") * threshold_pct / (100 + threshold_pct))


def _suffix_overlaps(lefts: pa.Array, rights: pa.Array, missing: pa.Array) -> pa.Array:
    """Return the intersection size of each suffix pair, or null if it is below ``missing``."""

    def compute_overlap(
        left: np.ndarray, right: np.ndarray, min_overlap: int
    ) -> int | None:
        if overlap_bound(left, right, _SUFFIX_DEPTH) < min_overlap:
            return None
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap if overlap >= min_overlap else None

    overlaps = map(
        compute_overlap, iter_lists(lefts), iter_lists(rights), missing.to_pylist()
    )
    return pa.array(overlaps, pa.int64())


def overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of two sorted sets (the suffix filter).

    Recursively split both sets at a token; each pair of halves overlaps by at most the smaller size.
    """
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    found = int(split < len(right) and right[split] == left[middle])
    first_half_bound = overlap_bound(left[:middle], right[:split], depth - 1)
    return (
        first_half_bound
        + found
        + overlap_bound(left[middle + 1 :], right[split + found :], depth - 1)
    )
