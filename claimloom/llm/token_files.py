"""Write a corpus as flat files of token ids for training, and read them back.

The output directory holds shards in ``doc_id`` order, each made of two files:

- ``NAME.ids``: the concatenated token ids of its documents, as little-endian unsigned integers of
  2 or 4 bytes. A data loader can memory-map this file.
- ``NAME.index``: the magic bytes ``TKEF``, one byte for the integer width, and two Elias-Fano
  sequences: the document offsets and the document ids.

Each task attempt writes to unique file names, and only shards listed in the ``manifest`` Parquet
table belong to the corpus, so failed or retried tasks cannot corrupt it.
"""

import io
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, substring
from tokenizers import Tokenizer, models, pre_tokenizers

from claimloom.llm.elias_fano import EliasFano
from claimloom.llm.runtime import Batches, materialize, prepare_workers
from claimloom.llm.segments import SegmentEncoder
from claimloom.llm.texts import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    iter_slice_bounds,
)
from claimloom.sources.files import Folder

_MAGIC = b"TKEF"
_SEGMENTS_PER_CALL = 32
_DOCUMENTS_PER_READ, _IDS_PER_READ = 2**16, 2**21
_SHARD_SCHEMA = "task long, number long, name string, n_documents long, n_unnamed long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = 2**26,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write in ascending ``doc_id`` order.

    ``tokenizer_path`` is a local ``tokenizers`` file. The tokenizer adds no special tokens and
    encodes special-token strings as ordinary text. ``path`` is a new directory that all executors
    can access through PyArrow. A task rolls over to a new shard once the current one reaches
    ``shard_tokens`` tokens.

    Every row is written. Null text is treated as empty, rows with the same ``doc_id`` are ordered
    by text, and null ids sort first. Invalid UTF-8 is decoded as replacement characters. Empty
    input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    if (Folder(spark, path) / "manifest").exists():
        raise FileExistsError(f"{path} holds token files already")
    if not 0 <= eos_token_id < 2**31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    width = 2 if max(eos_token_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer))
    base_uri = _qualify_path(spark, path)

    def write_shards(batches: Batches) -> Batches:
        batches = iter(batches)
        for shard_index, first_batch in enumerate(batches):
            partition_id = first_batch["task"][0].as_py()
            name = f"shard-{partition_id:05}-{shard_index:03}-{uuid.uuid4().hex[:12]}"
            with _ShardWriter(base_uri, name, width) as writer:
                for batch in chain([first_batch], batches):
                    writer.add(
                        batch["doc_id"],
                        encoder.value.encode(batch["text"]),
                        eos_token_id,
                    )
                    if writer.counts["n_tokens"] >= shard_tokens:
                        break
            row = {
                "task": partition_id,
                "number": shard_index,
                "name": name,
                **writer.counts,
            }
            yield pa.RecordBatch.from_pylist([row])

    shards_df = materialize(
        docs_df.select(
            col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        # A text prefix lets a skewed doc_id span partitions while keeping range bounds small.
        .repartitionByRange("doc_id", substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", spark_partition_id())
        .mapInArrow(write_shards, _SHARD_SCHEMA)
    )
    # With one row per shard of about 128 MB, a single-partition window is safe.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    manifest_df = shards_df.withColumn(
        "start", cumulative_tokens - col("n_tokens")
    ).drop("task", "number")
    manifest_df.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read token files as one ``(doc_id, start, token_ids)`` row per document.

    ``start`` is the document's token offset in the corpus. ``token_ids`` is an array, or a binary
    value of little-endian 32-bit integers if ``packed`` is true.
    """
    prepare_workers(spark)
    base_uri = _qualify_path(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(base_uri, entry["name"])
            for doc_indices, bounds in shard.runs():
                is_null_id = doc_indices < entry["n_unnamed"]
                ids = shard.ids(bounds[0], bounds[-1]).astype("<i4")
                offsets = bounds - bounds[0]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            shard.doc_ids.at(doc_indices), mask=is_null_id
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "token_ids": (
                            _pack_token_ids(ids, offsets)
                            if packed
                            else list_array(ids, offsets)
                        ),
                    }
                )

    manifest_df = spark.read.parquet(f"{path}/manifest")
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_shards,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids, ids.itemsize * offsets).cast(pa.binary())


class TokenShard:
    """Random-access reader for one shard, usable from Spark tasks and data loaders."""

    def __init__(self, base_uri: str, name: str) -> None:
        self._files, self._stem = _resolve_path(base_uri, name)
        with self._files.open_input_stream(f"{self._stem}.index") as stream:
            index = io.BytesIO(stream.read())
        if index.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{self._stem}.index is no index of token ids")
        self._width = index.read(1)[0]
        self.bounds = EliasFano.read(index)
        self.doc_ids = EliasFano.read(index)

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at ``doc_index`` in this shard."""
        return self.ids(*self.bounds.at([doc_index, doc_index + 1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, end)`` in this shard."""
        with self._files.open_input_file(f"{self._stem}.ids") as file:
            data = file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", end - start)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document indices and token offsets in chunks small enough to read at once."""
        for first_index in range(0, self.doc_ids.size, _DOCUMENTS_PER_READ):
            doc_indices = np.arange(
                first_index,
                min(first_index + _DOCUMENTS_PER_READ, self.doc_ids.size) + 1,
            )
            bounds = self.bounds.at(doc_indices)
            for start, end in iter_slice_bounds(bounds, _IDS_PER_READ):
                yield doc_indices[start:end], bounds[start : end + 1]


class LibraryEncoder(SegmentEncoder):
    """Encoder backed by ``tokenizers``. Encodes word by word for plain byte-level tokenizers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._splits_at_words = _is_plain_byte_level(tokenizer)
        vocabulary = tokenizer.get_vocab()
        # A byte-level token has one character per byte, so its length equals its size in bytes.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, which must be valid UTF-8, as token ids. Nulls produce empty lists."""
        if self._splits_at_words:
            return super().encode(texts)
        full_texts = pc.fill_null(texts, "").to_pylist()
        return pa.array(self._encode_each(full_texts), pa.list_(pa.int32()))

    def encode_segments(self, segments: pa.Array) -> pa.LargeBinaryArray:
        """Encode segments in chunks joined at word starts, then split the ids by byte offset."""
        data, offsets = flatten_bytes(segments)
        is_chunk_start = ~np.array(
            pc.match_substring_regex(segments.cast(pa.string()), r"^ \pL"), bool
        )
        is_chunk_start[::_SEGMENTS_PER_CALL] = True
        chunks = binary_array(data, offsets[np.append(is_chunk_start, True)]).cast(
            pa.string()
        )
        ids = np.fromiter(
            chain.from_iterable(self._encode_each(chunks.to_pylist())), np.int32
        )
        return binary_array(
            ids,
            4 * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        for text in texts:
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and set(pre_tokenizer.alphabet()) <= set(tokenizer.get_vocab())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class _ShardWriter:
    """Context manager that streams token ids to a shard and writes the index on success."""

    def __init__(self, base_uri: str, name: str, width: int) -> None:
        self._files, self._stem = _resolve_path(base_uri, name)
        self._width = width
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[np.ndarray] = []
        self.counts = {"n_documents": 0, "n_unnamed": 0, "n_tokens": 0}

    def __enter__(self) -> "_ShardWriter":
        self._files.create_dir(self._stem.rpartition("/")[0])
        self._stream = self._files.open_output_stream(f"{self._stem}.ids")
        return self

    def add(self, doc_ids: pa.Array, token_ids: pa.Array, eos_token_id: int) -> None:
        ids, offsets = flatten_lists(token_ids)
        ids_with_eos = np.insert(
            ids.to_numpy().astype(f"<u{self._width}"), offsets[1:], eos_token_id
        )
        self._stream.write(ids_with_eos)
        self._lengths.append(np.diff(offsets) + 1)
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self.counts["n_documents"] += len(doc_ids)
        self.counts["n_unnamed"] += doc_ids.null_count
        self.counts["n_tokens"] += len(ids_with_eos)

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type:
            return
        non_null_ids = np.concatenate(self._doc_ids)
        # Null ids sort first and are stored as the first non-null id; the manifest has their count.
        placeholder_ids = np.full(
            self.counts["n_unnamed"], non_null_ids[0] if len(non_null_ids) else 0
        )
        with self._files.open_output_stream(f"{self._stem}.index") as stream:
            stream.write(_MAGIC + bytes([self._width]))
            stream.write(
                EliasFano.of(
                    lengths_to_offsets(np.concatenate(self._lengths))
                ).to_bytes()
            )
            stream.write(
                EliasFano.of(np.concatenate([placeholder_ids, non_null_ids])).to_bytes()
            )


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a URI as Spark does, mapping Hadoop's ``s3a`` to PyArrow's ``s3``."""
    return re.sub("^s3a:", "s3:", Folder(spark, path).uri())


def _resolve_path(base_uri: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(base_uri)
    return filesystem, f"{root}/{name}"
