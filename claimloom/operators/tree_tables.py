"""Boosted trees as broadcast arrays, for models that are too large to inline in a query plan."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, lit, map_from_arrays

from claimloom.functions.columns import zero_if_null
from claimloom.functions.risk import logistic
from claimloom.session import add_package_to_worker_path

LEAF = -1


class TreeTables:
    """Equivalent of ``TreeEnsemble`` that uses vectorized tree traversal over Arrow batches."""

    def __init__(self, trees_df: DataFrame, input_cols: Sequence[str]) -> None:
        """Collect and broadcast the model, which already fit on one machine during training."""
        add_package_to_worker_path(trees_df.sparkSession)
        self.inputs = tuple(input_cols)
        trees = trees_df.select("tree_no", "tree_id", "weight", "nodes").toArrow()
        sorted_trees = trees.sort_by(
            [("tree_no", "ascending"), ("tree_id", "ascending")]
        )
        self._nodes = trees_df.sparkSession.sparkContext.broadcast(
            _NodeArrays(sorted_trees)
        )

    def score(self, rows: DataFrame, into: str = "risk_score") -> DataFrame:
        """Add the probability of the positive class. Null inputs are treated as 0."""
        broadcast_nodes = self._nodes
        log_odds_udf = arrow_udf(
            lambda batch: broadcast_nodes.value.log_odds(batch), "double"
        )
        return rows.withColumn(into, logistic(log_odds_udf(self._vector())))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one per ``feature``, with its ``contribution`` to the log-odds."""
        broadcast_nodes = self._nodes
        contributions_udf = arrow_udf(
            lambda batch: broadcast_nodes.value.credits(batch), "array<double>"
        )
        contribution_map = map_from_arrays(
            lit(list(self.inputs)), contributions_udf(self._vector())
        )
        return rows.select(
            "*", explode(contribution_map).alias("feature", "contribution")
        )

    def _vector(self) -> Column:
        return array(*(zero_if_null(name).cast("double") for name in self.inputs))


class _NodeArrays:
    """The nodes of all trees in flat arrays, with predictions scaled to log-odds contributions."""

    def __init__(self, trees: pa.Table) -> None:
        node_counts = pc.list_value_length(trees["nodes"]).to_numpy()
        nodes = pa.Table.from_struct_array(pc.list_flatten(trees["nodes"]))
        self.roots = np.cumsum(node_counts) - node_counts
        self.feature = nodes["feature"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy()
        self.left = nodes["left_child"].to_numpy() + np.repeat(self.roots, node_counts)
        self.right = nodes["right_child"].to_numpy() + np.repeat(
            self.roots, node_counts
        )
        weights = np.repeat(trees["weight"].to_numpy(), node_counts)
        self.value = 2 * weights * nodes["prediction"].to_numpy()

    def log_odds(self, batch: pa.Array) -> pa.Array:
        features = _to_matrix(batch)
        total = np.zeros(len(batch))
        for root in self.roots:
            current_nodes = np.full(len(batch), root)
            for row_indices, _, children in self._moves(root, features):
                current_nodes[row_indices] = children
            total += self.value[current_nodes]
        return pa.array(total)

    def credits(self, batch: pa.Array) -> pa.Array:
        features = _to_matrix(batch)
        contributions = np.zeros_like(features)
        for root in self.roots:
            for row_indices, parents, children in self._moves(root, features):
                contributions[row_indices, self.feature[parents]] += (
                    self.value[children] - self.value[parents]
                )
        return pa.array(list(contributions), pa.list_(pa.float64()))

    def _moves(
        self, root: int, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, parent and child indices per tree level, for rows not yet at a leaf."""
        row_indices = np.arange(len(features))
        nodes = np.full(len(features), root)
        while (is_internal := self.feature[nodes] != LEAF).any():
            row_indices = row_indices[is_internal]
            parents = nodes[is_internal]
            goes_left = (
                features[row_indices, self.feature[parents]] <= self.threshold[parents]
            )
            nodes = np.where(goes_left, self.left[parents], self.right[parents])
            yield row_indices, parents, nodes


def _to_matrix(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy().reshape(len(batch), -1)
