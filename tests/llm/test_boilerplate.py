"""Tests that boilerplate lines are removed only from the hosts that repeat them."""

import re

from pyspark.sql.functions import lit, try_parse_url

from claimloom.llm import queries
from claimloom.llm.boilerplate import remove_boilerplate
from tests.helpers import assert_same_rows, run_sql, setting
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_tuples,
    get_physical_plan,
)


def run_boilerplate_removal(spark, rows, **options):
    result = remove_boilerplate(documents(spark, rows), **options)
    return collect_tuples(result, "doc_id", "text", "n_dropped")


def test_removes_only_lines_exceeding_max_share_per_host(spark):
    def make_pages(host, first_id, n_pages, n_with_menu):
        texts = (f"page {n}" + "\nmenu" * (n < n_with_menu) for n in range(n_pages))
        return [(doc_id, text, host) for doc_id, text in enumerate(texts, first_id)]

    rows = [
        *make_pages("above", 0, 10, 4),
        *make_pages("at", 100, 10, 3),
        *make_pages("small", 200, 2, 2),
    ]
    expected = [(n, f"page {n}", 1) if n < 4 else (n, text, 0) for n, text, _ in rows]
    assert run_boilerplate_removal(
        spark, rows, max_share=0.3, min_pages=3
    ) == sort_rows(expected)


def test_counts_each_line_once_per_distinct_page(spark):
    rows = [(n, "copied page") for n in range(9)] + [
        (9, "refrain\n" * 9),
        (10, "other"),
    ]
    assert run_boilerplate_removal(spark, rows, min_pages=2) == sort_rows(
        (*row, 0) for row in rows
    )


def test_ignores_surrounding_whitespace_and_preserves_blank_lines(spark):
    rows = [
        (1, "menu\n\na\n menu\r\n"),
        (1, "menu\n\nb"),
        (None, "\tmenu"),
        (2, "Menu"),
    ]
    rows += [rows[0], (3, None)]
    expected = [(1, "\na\n", 2)] * 2 + [
        (1, "\nb", 1),
        (None, "", 1),
        (2, "Menu", 0),
        (3, None, 0),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert run_boilerplate_removal(spark, rows, min_pages=2) == sort_rows(expected)


def test_accepts_host_parsed_from_url(spark):
    urls = [
        "http://a.example/1",
        "https://a.example/2?x",
        "http://b.example/",
        "not a url",
    ]
    rows = [(n, f"menu\n{n}", url) for n, url in enumerate(urls)]
    result = run_boilerplate_removal(
        spark, rows, host=try_parse_url("source", lit("HOST")), min_pages=2
    )
    assert [text for _, text, _ in result] == ["0", "1", "menu\n2", "menu\n3"]


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    rows = [(n, f"{boilerplate}\nown {n}") for n in range(2)]
    assert run_boilerplate_removal(spark, rows, min_pages=2) == [
        (n, f"own {n}", 50_000) for n in range(2)
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    assert run_boilerplate_removal(spark, make_edge_case_rows()) == sort_rows(
        (*row, 0) for row in make_edge_case_rows()
    )
    assert run_boilerplate_removal(spark, []) == []


def test_query_matches_reference_sql_without_python_udfs(spark, large_tables):
    result = queries.texts_without_boilerplate(spark, large_tables)
    expected = run_sql(large_tables, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert_same_rows(result, expected)
    assert any(row["n_dropped"] for row in expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
