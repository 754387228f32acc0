"""Tests that spaced-seed matching finds the same overlaps as a brute-force alignment search."""

import random
import re

import pytest

from claimloom.llm import queries
from claimloom.llm.decontamination import OverlapRule, mark_contaminated
from tests.helpers import read_stored_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    words,
)

ITEM_SCHEMA = "item_id long, text string, words int"


def brute_force_overlaps(text, items):
    doc_words = re.findall(r"[^\W_]+", (text or "").lower())
    overlaps = set()
    for item_id, item in items:
        item_words = re.findall(r"[^\W_]+", (item or "").lower())
        length = min(len(item_words), 13)
        for shift in range(-len(item_words), len(doc_words)) if length >= 8 else ():
            starts = range(
                max(shift, 0), min(len(doc_words), shift + len(item_words)) - length + 1
            )
            distances = {
                start: sum(
                    doc_words[i] != item_words[i - shift]
                    for i in range(start, start + length)
                )
                for start in starts
            }
            matches = [
                start for start in starts if distances[start] <= 2 * length // 13
            ]
            if matches:
                overlaps.add(
                    (item_id, matches[0], matches[-1] + length, min(distances.values()))
                )
    return sorted(overlaps)


def run_mark_contaminated(spark, rows, items, **options):
    benchmark = spark.createDataFrame([(*item, 0) for item in items], ITEM_SCHEMA)
    return mark_contaminated(documents(spark, rows), benchmark, **options).collect()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(substitutions=3)


def test_tolerates_at_most_two_substitutions(spark):
    item = [f"w{n}" for n in range(13)]
    edits = [{i, j} for i in range(13) for j in range(i + 1)] + [{0, 1, 2}]
    texts = [
        " ".join("x" if n in edit else word for n, word in enumerate(item))
        for edit in edits
    ]
    result = sorted(
        run_mark_contaminated(
            spark, list(enumerate(texts)), [(7, ", ".join(item).upper())]
        )
    )
    expected = [[(7, 0, 13, len(edit))] for edit in edits[:-1]] + [[]]
    assert [list(map(tuple, row.overlaps)) for row in result] == expected


@pytest.mark.parametrize("max_broadcast_bytes", [2**27, 0])
def test_matches_brute_force_on_random_edits(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [
        (n, prose(f"item{n}", length))
        for n, length in enumerate([5, 8, 9, 12, 13, 14, 40])
    ]
    items += [items[-1], (20, None), (21, ""), (22, "an " * 20)]

    def make_contaminated_text(seed):
        passage = rng.choice(items[:7])[1].split()[rng.choice([0, 0, 0, 1, 3]) :]
        edited = ["other" if rng.random() < 0.1 else word for word in passage]
        return " ".join(
            [*words(seed, rng.randrange(4)), *edited, *words(-seed, seed % 3)]
        )

    rows = [(n, make_contaminated_text(n)) for n in range(150)] + [
        (n, prose(n, 60)) for n in range(10)
    ]
    rows += [
        (None, items[6][1]),
        (5, f"{items[4][1]}\n" * 3),
        (6, "an " * 30),
        rows[0],
        (7, None),
    ]
    result = run_mark_contaminated(
        spark, rows, items, max_broadcast_bytes=max_broadcast_bytes
    )
    assert (
        len(result) == len(rows) and 40 < sum(row.contaminated for row in result) < 120
    )
    for row in result:
        assert list(map(tuple, row.overlaps)) == brute_force_overlaps(row.text, items)
        assert row.contaminated == bool(row.overlaps)


def test_detects_passage_at_end_of_long_document(spark):
    item = " ".join(f"w{n}" for n in range(20))
    rows = [*make_edge_case_rows(), (99, f"{prose(0, 200_000)} {item}")]
    flagged = [
        row
        for row in run_mark_contaminated(spark, rows, [(None, item)])
        if row.contaminated
    ]
    assert [(row.doc_id, *row.overlaps[0]) for row in flagged] == [
        (99, None, 200_000, 200_020, 0)
    ]


def test_handles_empty_tables(spark):
    assert run_mark_contaminated(spark, [], [(1, prose(1, 20))]) == []
    assert [
        row.contaminated
        for row in run_mark_contaminated(spark, [(1, prose(1, 20))], [])
    ] == [False]


def test_query_flags_all_verbatim_matches_without_python_udfs(spark, tables):
    result = queries.benchmark_overlaps(spark, tables)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    items = [item["text"] for item in read_stored_rows(tables, "benchmark")]
    docs = read_stored_rows(tables, "documents")
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(docs) / 10
    )
