"""Approximate nearest neighbour search using multi-index hashing of learned binary codes.

Vectors are sharded by a hash of their id, so even identical vectors cannot cause task skew.
Each shard is cogrouped with each query block once. It probes its substring tables for all codes
within a Hamming radius, re-ranks the candidates by exact distance, and emits only its local top k.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from claimloom.llm.hamming import MultiIndex, Quantizer
from claimloom.llm.runtime import choose_group_count, materialize, prepare_workers

_MIN_SHARD_ROWS = 1024
_CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class HashIndex:
    """Indexed vectors with ``code`` and ``shard`` columns, plus the Hamming search radius."""

    rows: DataFrame
    quantizer: Quantizer
    radius: int
    shards: int
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_rows: int = 10_000,
        shard_values: int = 2**22,
        seed: int = 0,
    ) -> "HashIndex":
        """Build a ``k``-nearest-neighbour index over ``vectors`` (vec_id, embedding).

        The quantizer is fitted on at most ``sample_rows`` rows. The search radius is the smallest
        that reaches the target ``recall`` on that sample; neighbours are closer in the full data.
        Each shard holds at most roughly ``shard_values`` vector components.

        Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most
        common length, or has a null or non-finite component. Duplicate ids keep the
        lexicographically smallest vector.
        """
        spark = vectors.sparkSession
        prepare_workers(spark)
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        deduped_df = _deduplicate_vectors(valid_df, dimensions)
        sample_table = (
            deduped_df.orderBy(xxhash64("vec_id", lit(seed)))
            .limit(sample_rows)
            .toArrow()
        )
        sample = (
            _to_matrix(sample_table["embedding"], dimensions)
            if count
            else np.zeros((1, dimensions))
        )
        quantizer = Quantizer.fit(sample, seed)
        num_shards = choose_group_count(
            spark, count, _MIN_SHARD_ROWS, max(1, shard_values // dimensions)
        )
        encoded_df = deduped_df.withColumns(
            {"code": _encode_embedding(quantizer), "shard": _hash_bucket(num_shards)}
        )
        return cls(
            materialize(encoded_df),
            quantizer,
            _calibrate_radius(sample, quantizer, k, recall),
            num_shards,
            k,
        )

    def search(self, queries: DataFrame, block_rows: int = 4096) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches of each query.

        ``queries`` has the same schema as the input vectors and is filtered and deduplicated the
        same way. ``score`` is the double-precision Euclidean distance, ties go to the smaller id,
        and a query never matches its own id. Each query's home shard expands the radius until it
        has ``k`` candidates or has scanned all its rows, so outlier queries still get results.
        """
        queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), len(self.quantizer.centre)
        )
        queries = materialize(
            queries.withColumn("code", _encode_embedding(self.quantizer))
        )
        num_blocks = max(1, -(-queries.count() // block_rows))
        query_df = queries.withColumns(
            {"block": _hash_bucket(num_blocks), "home": _hash_bucket(self.shards)}
        )
        query_df = query_df.withColumn("shard", _explode_bucket_ids(self.shards))
        index_df = self.rows.withColumn("block", _explode_bucket_ids(num_blocks))
        quantizer = self.quantizer
        radius = self.radius
        k = self.k
        candidates_df = (
            index_df.groupBy("shard", "block")
            .cogroup(query_df.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, query_block: _search_shard(
                    shard, query_block, quantizer, radius, k
                ),
                "query_id long, vec_id long, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.filter(size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets).cast("int")


def _explode_bucket_ids(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _encode_embedding(quantizer: Quantizer) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantizer.encode(_to_matrix(vectors, len(quantizer.centre)))
        return pa.array(codes.view(np.int64))

    return arrow_udf(encode, "long")("embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _calibrate_radius(
    sample: np.ndarray, quantizer: Quantizer, k: int, recall: float
) -> int:
    """Return the smallest Hamming radius that reaches the target ``recall`` on the sample.

    The sample is deduplicated first, because duplicates of a query match at any radius.
    """
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    if len(sample) <= k:
        return quantizer.bits
    codes = quantizer.encode(sample)
    hamming_distances = []
    for query, code in zip(sample[:_CALIBRATION_QUERIES], codes):
        nearest = np.argsort(_euclidean_distances(sample, query))[1 : k + 1]
        hamming_distances.append(np.bitwise_count(codes[nearest] ^ code))
    return int(np.quantile(hamming_distances, recall, method="higher"))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, quantizer: Quantizer, radius: int, k: int
) -> pa.Table:
    dimensions = len(quantizer.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dimensions)
    index = MultiIndex(shard["code"].to_numpy().view(np.uint64), quantizer.bits)
    query_ids, vec_ids, scores = [], [], []
    for query_id, query, code, is_home_shard in zip(
        query_block["vec_id"].to_pylist(),
        _to_matrix(query_block["embedding"], dimensions),
        query_block["code"].to_numpy().view(np.uint64).tolist(),
        pc.equal(query_block["home"], query_block["shard"]).to_pylist(),
    ):
        for search_radius in range(radius, quantizer.bits + 1):
            candidates = index.within(code, search_radius)
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= k or not is_home_shard:
                break
        distances = _euclidean_distances(vectors[candidates], query)
        if len(candidates) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((ids[candidates], distances))[:k]
        query_ids += [query_id] * len(top_k)
        vec_ids += ids[candidates[top_k]].tolist()
        scores += distances[top_k].tolist()
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": pa.array(vec_ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
        }
    )
