"""Score and explain rows by compiling stored boosted trees to SQL that runs in the JVM."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, map_from_arrays, size

from claimloom.functions.columns import zero_if_null
from claimloom.functions.risk import logistic
from claimloom.operators.tree_tables import LEAF, TreeTables

# Models with up to this many nodes are inlined in the query plan. Larger ones use broadcast arrays.
MAX_PLAN_NODES = 20_000

# Evaluates to 0, but the higher-order function excludes the projection from whole-stage code
# generation, which would put all trees in one method that is too large for the JIT compiler.
_CODEGEN_SPLIT_EXPR = "aggregate(array(0D), 0D, (total, item) -> total)"

DecisionPath = tuple[Row, ...]


@dataclass(frozen=True)
class TreeEnsemble:
    """Weighted regression trees whose sum is half the log-odds of the positive class."""

    trees: tuple[Row, ...]
    inputs: tuple[str, ...]

    @classmethod
    def load(cls, trees_df: DataFrame, input_cols: Sequence[str]) -> "Trees | None":
        """Load one model from its rows in a tree table, or return None if there are none."""
        node_count = trees_df.agg(F.sum(size("nodes"))).first()[0]
        if not node_count:
            return None
        if node_count > MAX_PLAN_NODES:
            return TreeTables(trees_df, input_cols)
        trees = trees_df.select("tree_no", "tree_id", "weight", "nodes").collect()
        return cls(tuple(sorted(trees, key=lambda tree: tree[:2])), tuple(input_cols))

    def score(self, rows: DataFrame, into: str = "risk_score") -> DataFrame:
        """Add the probability of the positive class. Null inputs are treated as 0."""

        def build_log_odds_sql(tree: Row) -> str:
            return _tree_to_sql(
                tree,
                lambda path: _double_literal(2 * tree.weight * path[-1].prediction),
            )

        score = logistic(_sum([build_log_odds_sql(tree) for tree in self.trees]))
        return self._with_inputs(rows).select(
            *rows.drop(into).columns, score.alias(into)
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one per ``feature``, with its ``contribution`` to the log-odds.

        The change in prediction at each split is attributed to the split feature. Each tree is
        traversed once, and all of its contributions are then looked up by leaf index.
        """
        leaf_cols = {}
        terms_by_feature = [[] for _ in self.inputs]
        for tree_index, tree in enumerate(self.trees):
            leaf_sql, paths = _leaf_index_sql(tree)
            leaf_cols[f"_leaf{tree_index}"] = _sum([leaf_sql]).cast("int")
            for feature, terms in enumerate(terms_by_feature):
                leaf_contributions = [
                    2 * tree.weight * _feature_contribution(path, feature)
                    for path in paths
                ]
                if any(leaf_contributions):
                    literals_sql = ", ".join(map(_double_literal, leaf_contributions))
                    terms.append(f"get(array({literals_sql}), _leaf{tree_index})")
        contribution_cols = {
            f"_share{feature}": _sum(terms)
            for feature, terms in enumerate(terms_by_feature)
        }
        contribution_map = map_from_arrays(
            lit(list(self.inputs)), array(*contribution_cols)
        )
        contributions_df = (
            self._with_inputs(rows)
            .withColumns(leaf_cols)
            .withColumns(contribution_cols)
        )
        return contributions_df.select(
            *rows.columns, explode(contribution_map).alias("feature", "contribution")
        )

    def _with_inputs(self, rows: DataFrame) -> DataFrame:
        indexed_inputs = enumerate(self.inputs)
        return rows.withColumns(
            {f"_x{i}": zero_if_null(name).cast("double") for i, name in indexed_inputs}
        )


Trees = TreeEnsemble | TreeTables


def _tree_to_sql(tree: Row, leaf_to_sql: Callable[[DecisionPath], str]) -> str:
    """Compile a tree to nested SQL conditions, calling ``leaf_to_sql`` with each leaf's path."""

    def compile_subtree(path: DecisionPath) -> str:
        node = path[-1]
        if node.feature == LEAF:
            return leaf_to_sql(path)
        left = compile_subtree((*path, tree.nodes[node.left_child]))
        right = compile_subtree((*path, tree.nodes[node.right_child]))
        return f"if(_x{node.feature} <= {_double_literal(node.threshold)}, {left}, {right})"

    return compile_subtree((tree.nodes[0],))


def _leaf_index_sql(tree: Row) -> tuple[str, list[DecisionPath]]:
    """Return the SQL for a row's leaf index, and the decision paths in leaf index order."""
    paths = []

    def assign_leaf_index(path: DecisionPath) -> str:
        paths.append(path)
        return str(len(paths) - 1)

    return _tree_to_sql(tree, assign_leaf_index), paths


def _feature_contribution(path: DecisionPath, feature: int) -> float:
    edges = (
        (parent, child) for parent, child in pairwise(path) if parent.feature == feature
    )
    return sum(child.prediction - parent.prediction for parent, child in edges)


def _sum(terms: Sequence[str]) -> Column:
    return expr(_balanced_sum([*terms, _CODEGEN_SPLIT_EXPR]))


def _double_literal(value: float) -> str:
    text = repr(float(value))
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum whose nesting depth is logarithmic in the number of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
