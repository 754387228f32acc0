"""Find benchmark passages in training documents, even where some words were replaced.

At every word position, fixed masks pick some of the following words and ignore the others. The
hashes of these spaced seeds are joined with those of the benchmark, and the aligned words around
each hit are compared. The masks are such that every overlap leaves one seed intact, so the result
equals that of comparing all windows. Only built-in functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.runtime import materialize, with_lookup_columns


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if ``window`` aligned words differ in at most ``substitutions`` places.

    A benchmark item with fewer words must occur whole, with proportionally fewer substitutions.
    One with fewer than ``min_words`` could occur by chance, and is no evidence. In a mask, 1 marks
    a word that is hashed and 0 one that is ignored.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("101111", "111011")

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and the window")
        for length in range(self.min_words, self.window + 1):
            seeds = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ]
            for changed in combinations(
                range(length), length * self.substitutions // self.window
            ):
                if not any(seed.isdisjoint(changed) for seed in seeds):
                    raise ValueError(
                        f"The masks miss {length} words with changes at {changed}"
                    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    max_broadcast_bytes: int = 2**27,
) -> DataFrame:
    """Set ``contaminated`` and ``overlaps`` for the ``text`` of each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in lower
    case. An overlap is ``(item_id, start, end, substitutions)`` for one alignment with an item:
    the words from its first matching window to its last, counted from 0 with the end exclusive,
    and the substitutions in its best window.

    If the benchmark's seeds take at most ``max_broadcast_bytes``, they are broadcast and the corpus
    is searched without a shuffle. Otherwise the seeds of both sides are shuffled.

    Every row is kept. Null and empty texts overlap nothing, ids may be null or repeated, and a
    repeated benchmark row counts once.
    """
    rule = rule or OverlapRule()
    row_key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("content"))
    corpus = docs.select(row_key.alias("key"), _tokenize_words().alias("words"))
    index = materialize(_build_benchmark_index(benchmark, rule))
    seeds = _with_seeds(corpus, rule)
    if _estimate_index_bytes(index) <= max_broadcast_bytes:
        hits = seeds.join(broadcast(index), "seed")
    else:
        hits = corpus.join(seeds.drop("words").join(index, "seed"), "key")
    found = (
        _verify_hits(hits, rule)
        .groupBy("key")
        .agg(collect_list("overlap").alias("overlaps"))
    )
    return with_lookup_columns(
        docs,
        row_key,
        materialize(found),
        lambda match: {
            "contaminated": match.isNotNull(),
            "overlaps": coalesce(sort_array(match["overlaps"]), array()),
        },
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


def _tokenize_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """One row per word ``position`` and mask. A mask that passes the end gives a null ``seed``."""
    position = col("position")
    count = size("words")

    def seed(number: int, mask: str) -> Column:
        picked = (get("words", position + offset) for offset in _mask_offsets(mask))
        return when(position + len(mask) <= count, xxhash64(lit(number), *picked))

    seeds = array(*(seed(number, mask) for number, mask in enumerate(rule.masks)))
    positions = when(count >= rule.min_words, sequence(lit(0), count - 1))
    return texts.withColumn("position", explode(positions)).withColumn(
        "seed", explode(seeds)
    )


def _build_benchmark_index(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Each seed with its ``context``: the words of all windows that contain it.

    ``lead`` of these words come before the seed.
    """
    items = benchmark.select("item_id", _tokenize_words().alias("words")).distinct()
    position = col("position")
    lead = least(position, lit(rule.window - min(map(len, rule.masks))))
    return (
        _with_seeds(items, rule)
        .filter(col("seed").isNotNull())
        .select(
            "seed",
            "item_id",
            position.alias("item_position"),
            lead.alias("lead"),
            F.slice("words", position - lead + 1, lead + rule.window).alias("context"),
        )
    )


def _estimate_index_bytes(index: DataFrame) -> int:
    content = octet_length(concat_ws("", col("item_id").cast("string"), "context"))
    return index.agg(F.sum(content + 16 * size("context") + 128)).first()[0] or 0


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare every window of a hit's context, and merge the matching ones by their alignment."""
    length = least(size("context"), lit(rule.window))
    shift = col("shift")
    start = col("position") - col("lead") + shift
    agreeing = sum(
        when(
            get("words", start + offset) == get("context", shift + offset), 1
        ).otherwise(0)
        for offset in range(rule.window)
    )
    windows = (
        hits.withColumn("shift", explode(sequence(lit(0), size("context") - length)))
        .filter((start >= 0) & (start + length <= size("words")))
        .filter((length - agreeing) * rule.window <= length * rule.substitutions)
    )
    overlap = struct(
        "item_id",
        F.min(start).alias("start"),
        F.max(start + length).alias("end"),
        F.min(length - agreeing).alias("substitutions"),
    )
    alignment = col("position") - col("item_position")
    return windows.groupBy("key", "item_id", alignment).agg(overlap.alias("overlap"))
