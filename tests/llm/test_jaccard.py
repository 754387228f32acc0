"""Test the Jaccard join's connected components against a brute-force all-pairs comparison."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import jaccard, queries, shingles
from claimloom.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    overlap_bound,
)
from claimloom.session import get_shared_folder
from tests.helpers import setting, read_stored_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_tuples,
    prose,
    words,
)


def shingle_set(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_components(rows, width=5, threshold_percent=75):
    sets = [shingle_set(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        (row[0], len(doc_shingles), min_id)
        for row, doc_shingles, min_id in zip(rows, sets, min_ids)
    )


def collect_components(df):
    return collect_tuples(df, "doc_id", "n_shingles", "component_id")


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 2)] = [f"w{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(tokens)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_filter_never_underestimates_overlap(left, right, depth):
    bound = overlap_bound(np.array(sorted(left)), np.array(sorted(right)), depth)
    assert len(left & right) <= bound <= min(len(left), len(right))
    assert depth < 7 or bound == len(left & right)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    def make_text(shingle_count):
        return " ".join(f"w{n}" for n in range(shingle_count + 4))

    rows = [
        (9, make_text(9)),
        (12, make_text(12)),
        (16, make_text(16)),
        (22, make_text(22)),
        (1, make_text(16).upper()),
    ]
    result = find_near_duplicates(documents(spark, rows))
    expected = [(9, 9, 1), (12, 12, 1), (16, 16, 1), (22, 22, 22), (1, 16, 1)]
    assert collect_components(result.documents) == sort_rows(expected)
    links = {frozenset(link[:2]): link.jaccard for link in result.links.collect()}
    threshold_links = {frozenset(ids): 0.75 for ids in [(9, 12), (12, 16), (12, 1)]}
    assert links == {**threshold_links, frozenset((1, 16)): 1.0}


@pytest.mark.parametrize(
    "width, percent, crowded", [(5, 75, 16), (5, 75, 1), (2, 50, 4)]
)
def test_matches_brute_force_near_threshold(
    spark, monkeypatch, width, percent, crowded
):
    monkeypatch.setattr(jaccard, "_CROWDED", crowded)
    monkeypatch.setattr(shingles, "_MAX_BUCKET", 2000)
    rng, texts = random.Random(crowded), []
    for seed, (length, n_copies) in enumerate(
        [(8, 10), (30, 40), (60, 120), (150, 40)]
    ):
        original = words(seed, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 2 + length // 25))
            for _ in range(n_copies)
        ]
    texts += [
        f"{prose('passage', 70)} {prose(n, rng.randint(5, 40))}" for n in range(60)
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        result = find_near_duplicates(documents(spark, rows), width, percent)
    assert collect_components(result.documents) == brute_force_components(
        rows, width, percent
    )


def test_link_count_is_linear_in_component_size(spark):
    original = [f"w{n}" for n in range(200)]
    rows = [
        (n, " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert {row[2] for row in collect_components(result.documents)} == {0}
    assert result.links.count() < 2 * len(rows)


def test_shingling_peak_memory_is_proportional_to_output_size():
    distinct_texts = [prose(n, 500) for n in range(8)] + [None, "short"]
    texts, (base_hashes, _) = pa.array(distinct_texts * 300), shingles.shingle_sets(
        pa.array(distinct_texts), 5
    )
    tracemalloc.start()
    try:
        hashes, text_indices = shingles.shingle_sets(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * (hashes.nbytes + text_indices.nbytes)
    assert np.array_equal(hashes, np.tile(base_hashes, 300))
    assert (
        np.bincount(text_indices).tolist()
        == [len(shingle_set(text)) for text in distinct_texts] * 300
    )


def test_only_texts_are_written_as_one_file_per_shuffle_partition(spark):
    session = spark.newSession()
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, f"{prose(n // 2, 60)} ending{n}") for n in range(80)]
    existing_files = set(shared_dir.glob("*/part-*"))
    deduplicated_df = drop_near_duplicates(documents(session, rows))
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(rows[::2])
    file_counts = Counter(
        file.parent for file in set(shared_dir.glob("*/part-*")) - existing_files
    )
    assert sum(count > 2 for count in file_counts.values()) == 1


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "ONE\t"),
        (21, "É"),
        (22, "é"),
        (None, "one"),
        (None, "No  id"),
    ]
    result_df = find_near_duplicates(documents(spark, rows)).documents
    assert collect_components(result_df) == brute_force_components(rows)
    assert collect_tuples(
        result_df.select("key", "node").distinct(), "key", "node"
    ) == [("extra", "extra")]


def test_empty_input_returns_no_documents_or_links(spark):
    result = find_near_duplicates(documents(spark, []))
    assert result.documents.isEmpty() and result.links.isEmpty()


def test_deduplication_keeps_one_row_per_component(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected = [
        (1, f"{text} more"),
        (5, None),
        (6, ""),
        (7, ""),
        (8, "x y"),
        (8, "z"),
        (None, other_text),
    ]
    duplicates = [
        (2, text),
        (3, text),
        (None, text),
        (1, f"{text} more"),
        (None, other_text),
        (9, "X  y"),
    ]
    docs_df = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_near_duplicate_components_query_matches_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tables, "documents")
    ]
    assert collect_components(
        queries.near_duplicate_components(spark, tables)
    ) == brute_force_components(rows)
