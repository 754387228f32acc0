"""Remove the lines that a site repeats on a large share of its pages, such as menus and footers.

Lines are counted as hashes, with partial aggregates, and no step gathers a host or a line in one
task. The texts themselves are shuffled once at most, by a key that differs even between copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.runtime import materialize, with_lookup_columns
from claimloom.operators.joins import join_aggregate

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_share: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Drop boilerplate lines from ``text``, and set ``n_lines`` (before) and ``n_dropped``.

    A line is boilerplate on a host if more than ``max_share`` of the host's pages contain it, and
    ``min_pages`` at least, which protects small sites. ``host`` may be an expression, such as
    ``try_parse_url(url, 'HOST')``. Lines end at line feeds and are compared without the white
    space around them. Blank lines always stay.

    A host's identical texts count as one page, so a much-copied page is not mistaken for
    boilerplate. Every row is kept, even if no line is left. A null text stays null, has no lines
    and is no page. Rows without a host form one host, and ``doc_id`` may be null or repeated.
    """
    lines = split("text", "\n")
    row_key = struct(
        xxhash64("doc_id", host).alias("origin"), xxhash64("text").alias("page")
    )
    hashed = materialize(
        docs.filter(col("text").isNotNull()).select(
            row_key.alias("key"),
            xxhash64(host).alias("host"),
            transform(lines, _line_hash).alias("lines"),
        )
    )
    drops = (
        hashed.select("key", "host", posexplode("lines").alias("position", "line"))
        .join(_find_boilerplate_lines(hashed, max_share, min_pages), ["host", "line"])
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )

    def cleaned(drop: Column) -> dict[str, Column]:
        kept = array_except(sequence(lit(0), size(lines) - 1), drop["positions"])
        # The outer function binds the lines, which would else be split again for each position.
        rest = transform(
            array(lines), lambda each: transform(kept, lambda at: each[at])
        )[0]
        return {
            "text": when(drop.isNull(), col("text")).otherwise(array_join(rest, "\n")),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_dropped": coalesce(array_size(drop["positions"]), lit(0)).cast("long"),
        }

    return with_lookup_columns(docs, row_key, drops, cleaned)


def _line_hash(line: Column) -> Column:
    bare = btrim(line, lit(_WHITESPACE_CHARS))
    return when(bare != "", xxhash64(bare))


def _find_boilerplate_lines(
    hashed: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    pages = hashed.select("host", "key.page", "lines").distinct()
    totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    frequent = (
        pages.select("host", explode(array_distinct("lines")).alias("line"))
        .filter(col("line").isNotNull())
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    shares = join_aggregate(frequent, totals, ["host"])
    # As a table of known size it is broadcast if it is small, before any line is shuffled.
    return materialize(
        shares.filter(col("pages") / col("host_pages") > max_share).select(
            "host", "line"
        )
    )
