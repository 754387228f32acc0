"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes losslessly."""

import hashlib
import heapq
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries, segments
from claimloom.llm.bpe import SPLIT_PATTERN, ByteLevelBpe, Codec, RankQueue, read_ranks
from tests.helpers import read_stored_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_tuples,
    get_physical_plan,
    prose,
    vocabulary_path,
)

RANKS = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
CODEC = Codec(RANKS)
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


REFERENCE_ENCODER = make_reference_encoder(RANKS)


def encode(codec, texts):
    return codec.encode(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize("ranks", [1, 64, 65, 5000, 300_000])
def test_rank_queue_matches_heapq_with_interleaved_pushes(ranks):
    rng = random.Random(ranks)
    queue = RankQueue(ranks)
    heap = [(ranks - 1, 0)]
    n_pushed = 1
    queue.push(*heap[0])
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        for _ in range(3 if n_pushed < 2000 else 0):
            new_entry = (rng.randrange(ranks), rng.randrange(20))
            n_pushed = n_pushed + 1
            queue.push(*new_entry)
            heapq.heappush(heap, new_entry)
    assert not heap


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from([*WHITE_SPACE, *"        \n\n''stlre1.-é€日😀\u0301"]))
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(texts):
    assert encode(CODEC, texts) == [REFERENCE_ENCODER(text) for text in texts]


def test_batched_texts_are_encoded_independently():
    ranks = RANKS | {b"  ": len(RANKS)}
    texts = ["a\n\n", "b  ", "c", "d", "'", "s"]
    assert encode(Codec(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in range(120)]
    assert encode(Codec(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encodes_very_long_pre_tokens():
    texts = [
        "a" * 100_001,
        "".join(random.Random(0).choices("etaoin", k=100_000)),
        " " * 30_000,
    ]
    assert encode(CODEC, texts) == [REFERENCE_ENCODER(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(segments, "_MAX_REMEMBERED_BYTES", 1000)
    codec = Codec(RANKS)
    for text in (prose(seed, 300) for seed in range(4)):
        assert encode(codec, [text]) == [REFERENCE_ENCODER(text)]
        assert 0 < codec.remembered.nbytes <= 1000


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    text = "Größe 日本語 привет, it's 42"
    assert encode(Codec(ranks), [text]) == [make_reference_encoder(ranks)(text)]


def test_invalid_utf8_round_trips():
    # Synthetic inputs that are deliberately not valid UTF-8.
    invalid_utf8 = [b"caf\xe9 \xff\xfe ok", b"\xe2\x82"]
    assert (
        CODEC.decode(CODEC.encode(pa.array(invalid_utf8))).to_pylist() == invalid_utf8
    )


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="byte"):
        Codec({b"a": 0})


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_columns_round_trip_without_shuffle(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    bpe = ByteLevelBpe(spark, RANKS)
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = docs.withColumn("ids", bpe.encode("text")).withColumn(
        "back", bpe.decode("ids")
    )
    expected = [
        (doc_id, REFERENCE_ENCODER(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_tuples(result, "doc_id", "ids", "back") == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_tables):
    def count_and_hash(text):
        ids = np.array(REFERENCE_ENCODER(text), "<u4")
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    result = queries.bpe_round_trip(spark, small_tables)
    expected = [
        (d["doc_id"], *count_and_hash(d["text"]))
        for d in read_stored_rows(small_tables, "documents")
    ]
    assert collect_tuples(result, *result.columns) == sort_rows(expected)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
