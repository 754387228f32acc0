"""Test that token files store the reference tokenizer's IDs in order, with an exact, compact index."""

import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import queries
from claimloom.llm.elias_fano import EliasFano
from claimloom.llm.token_files import (
    LibraryEncoder,
    TokenShard,
    read_token_files,
    write_token_files,
)
from tests.helpers import setting, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_tuples,
    prose,
    vocabulary_path,
)

BYTE_BPE = vocabulary_path("byte_bpe_50k.json")
ENCODER = LibraryEncoder(Tokenizer.from_file(BYTE_BPE))


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


REFERENCE_ENCODER = make_reference_encoder(BYTE_BPE)


def build_expected_layout(rows, end_id):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    token_ids = [[*REFERENCE_ENCODER(text), end_id] for _, text in rows]
    return list(
        zip(
            (row[0] for row in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=1))
def test_elias_fano_round_trips_sorted_sequences(values):
    stream = io.BytesIO(EliasFano.of(sorted(values)).to_bytes() + b"rest")
    assert EliasFano.read(stream).at(np.arange(len(values))).tolist() == sorted(values)
    assert stream.read() == b"rest"


def test_elias_fano_size_is_near_optimal_with_large_gap():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 2000, 100_000)
    lengths[500] = 10**8
    offsets = np.cumsum(lengths)
    indices = rng.integers(100_000, size=5000)
    encoded = EliasFano.of(offsets)
    assert np.array_equal(encoded.at(indices), offsets[indices])
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )
    with pytest.raises(IndexError):
        encoded.at([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from([*"     \n\t\x1c\x85\xa0\u1680\u2028\u3000''stl1.é日"]))
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(REFERENCE_ENCODER, texts)
    )


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = vocabulary_path("word_bpe_49k.json")
    encoded = LibraryEncoder(Tokenizer.from_file(path)).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    assert encoded.to_pylist() == list(
        map(make_reference_encoder(path), EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("end_id, width", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, end_id, width):
    rows = [
        *make_edge_case_rows(),
        (-5, "negative"),
        *((10**15 + n * n, prose(n, n)) for n in range(40)),
    ]
    output_dir = tmp_path / "token files"
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        write_token_files(
            documents(spark, rows), str(output_dir), BYTE_BPE, end_id, shard_tokens=300
        )
    # Simulate a partial shard file left by a lost task.
    (output_dir / "shard-00000-000-lost.ids").write_bytes(b"half")
    expected = build_expected_layout(rows, end_id)
    stored_df = read_token_files(spark, str(output_dir))
    assert collect_tuples(stored_df, "doc_id", "start", "token_ids") == sort_rows(
        expected
    )

    shards = spark.read.parquet(f"{output_dir}/manifest").orderBy("start").collect()
    token_ids = np.concatenate(
        [np.fromfile(output_dir / f"{shard.name}.ids", width) for shard in shards]
    )
    assert len(shards) > 4 and token_ids.tolist() == [
        token for row in expected for token in row[2]
    ]
    last_shard = TokenShard(str(output_dir), shards[-1].name)
    assert last_shard.document(shards[-1].n_documents - 1).tolist() == expected[-1][2]


def test_empty_table_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 2)


def test_token_file_offsets_query_matches_reference(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_tables, "documents")
    ]
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in build_expected_layout(rows, 2)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = queries.token_file_offsets(spark, small_tables)
    assert collect_tuples(result_df, *result_df.columns) == sort_rows(expected)
