"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains shrink geometrically, the number of edges never grows, and a node's neighbours are
aggregated to their minimum rather than collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimloom.operators.joins import join_aggregate
from claimloom.session import checkpoint_to_shared_folder


def component_roots(
    edges_df: DataFrame, src_col: str, dst_col: str, num_files: int | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum.

    Each step is checkpointed to ``num_files`` files, or to one file per task by default.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint_to_shared_folder(
            df.repartition(num_files) if num_files else df
        )

    current_edges_df = checkpoint(
        edges_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges_df):
        current_edges_df = checkpoint(
            _small_star(checkpoint(_large_star(current_edges_df)))
        )
    return current_edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_aggregate(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_aggregate(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("has_lower")
    )
    return degrees_df.filter(col("has_lower") & (col("links") > 1)).isEmpty()
