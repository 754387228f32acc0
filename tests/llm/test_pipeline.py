"""Test that each pipeline stage removes the content it targets and preserves clean documents."""

import pytest

import corpus_pipeline
from claimloom.sources.tables import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    collect_tuples,
    prose,
    words,
)

BENCHMARK_ITEM = " ".join(f"question{n}" for n in range(16))
FOOTER = "Ber co da el an fi."


def folder(spark, path, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def iter_stage_results(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {n: prose(n, 200) for n in range(60)}
    low_quality = {n: "!!! ".join(words(n, 100)).upper() for n in range(100, 130)}
    injected = {
        200: clean[1],
        201: f"{clean[2]} An.",
        202: f"{prose(202, 300)} {BENCHMARK_ITEM}",
        203: FOOTER,
    }
    rows = [(n, f"{text}\n{FOOTER}" if n % 2 else text) for n, text in clean.items()]
    labels = [(n, int(n in clean)) for n in clean | low_quality]
    data_dir = folder(
        spark,
        tmp_path,
        [*rows, *(low_quality | injected).items()],
        labels,
        [(0, BENCHMARK_ITEM)],
    )

    *filtered_dfs, encoded_df = iter_stage_results(spark, data_dir)
    assert all(df.columns == DOCUMENT_SCHEMA.names for df in filtered_dfs)
    high_quality, trimmed, deduplicated, decontaminated = (
        dict(collect_tuples(df, "doc_id", "text")) for df in filtered_dfs
    )
    assert high_quality.keys() - {203} == {*clean, 200, 201, 202}
    assert trimmed == {n: text for n, text in (clean | injected).items() if n != 203}
    assert filtered_dfs[1].filter("doc_id = 1").first().n_chars == len(clean[1])
    assert deduplicated.keys() == {*clean, 202}
    assert decontaminated == clean
    assert dict(
        collect_tuples(encoded_df, "doc_id", "decodes_exactly")
    ) == dict.fromkeys(clean, True)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_except_duplicates(spark, tmp_path, name, stage):
    data_dir = folder(
        spark, tmp_path, [], [(None, 1), (0, None)], [(None, None), (1, BENCHMARK_ITEM)]
    )
    n_duplicates = 2 if name == "jaccard_near_duplicates" else 0
    result_df = stage(spark, documents(spark, make_edge_case_rows()), data_dir)
    assert len(result_df.collect()) == len(make_edge_case_rows()) - n_duplicates


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [], [])).isEmpty()
