"""The claim risk classifier: training data, train/test split, fitting and scoring."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from claimloom.operators.quantiles import approx_quantiles
from claimloom.operators.roc import auc_per_key, score_counts
from claimloom.operators.trees import LEAF, TreeEnsemble, Trees
from claimloom.schemas import MODEL_INPUTS
from claimloom.session import checkpoint_to_shared_folder

SEED = 42
BINS = 32
TEST_SHARE = 0.2
TRAIN, TEST = "train", "test"

_SPLIT_BUCKETS = 1_000_000

# Boosting scans the data once per tree level, so tasks should be neither too small nor too large.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000

# Spark ML's debug string lists a tree's splits and leaves depth first, with full-precision values.
_DEBUG_STRING_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters: maximum tree depth and number of trees."""

    max_depth: int = 5
    max_iter: int = 50


DEFAULT_BOOSTING_PARAMS = Boosting()


def filter_labelled(gold_df: DataFrame) -> DataFrame:
    """Return the rows with a valid label (0 or 1)."""
    return gold_df.filter(col("label").isin(0, 1))


def with_train_test_split(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``subset`` (train or test) based on a hash of the claim id.

    Duplicates of a claim get the same subset, which prevents leakage into the holdout, and the
    assignment is stable as the table grows.
    """
    bucket = pmod(xxhash64(lit(seed), "claim_id"), lit(_SPLIT_BUCKETS))
    is_test = bucket < test_fraction * _SPLIT_BUCKETS
    return rows.withColumn("subset", when(is_test, TEST).otherwise(TRAIN))


def training_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the train subset."""
    return rows.filter(col("subset") == TRAIN)


class EmptyTrainingSetError(ValueError):
    """Raised when there are no labelled rows to train on."""


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML pipeline: a bucketizer, a vector assembler and gradient-boosted trees."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        params: Boosting = DEFAULT_BOOSTING_PARAMS,
        input_cols: Sequence[str] = MODEL_INPUTS,
    ) -> "Classifier":
        """Train a classifier to predict ``label``. Null inputs are treated as 0."""
        return TrainingSet(rows, input_cols).fit(params)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The names of the model's input columns."""
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def bin_limits(self) -> list[list[float]]:
        """The inclusive upper bound of each bin, per input column."""
        splits_array = self.pipeline.stages[0].getSplitsArray()
        return [
            [math.nextafter(split, -math.inf) for split in splits[1:]]
            for splits in splits_array
        ]

    @property
    def boosting(self) -> Boosting:
        """The hyperparameters that the model was fitted with."""
        gbt_model = self.pipeline.stages[-1]
        return Boosting(gbt_model.getMaxDepth(), gbt_model.getMaxIter())

    def score(self, rows: DataFrame, output_col: str = "risk_score") -> DataFrame:
        """Add the probability of label 1."""
        return self._trees.score(rows.fillna(0, list(self.inputs)), output_col)

    @cached_property
    def _trees(self) -> Trees:
        """The trees with bin thresholds mapped to raw values, so scoring skips vector assembly."""
        gbt_model = self.pipeline.stages[-1]
        bin_limits = self.bin_limits
        tree_data = {
            "tree_no": range(gbt_model.getNumTrees),
            "tree_id": range(gbt_model.getNumTrees),
            "weight": gbt_model.treeWeights,
            "nodes": [
                _nodes(tree.toDebugString, bin_limits) for tree in gbt_model.trees
            ],
        }
        trees_df = SparkSession.active().createDataFrame(pa.table(tree_data))
        return TreeEnsemble.load(trees_df, self.inputs)

    def auc_by_subset(self, rows: DataFrame) -> dict[str, float | None]:
        """Compute the exact ROC AUC for the train and test subsets."""
        scored_df = self.score(rows)
        counts_df = score_counts(
            scored_df, ["subset"], col("risk_score"), col("label") == 1
        )
        return {
            TRAIN: None,
            TEST: None,
            **dict(auc_per_key(counts_df, ["subset"]).collect()),
        }

    def holdout_auc(self, rows: DataFrame) -> float | None:
        """Compute the exact ROC AUC for the test subset; None if a class is missing."""
        return self.auc_by_subset(rows.filter(col("subset") == TEST))[TEST]


class TrainingSet:
    """Labelled rows, binned and aggregated into weighted training examples.

    The trees split only on bin indices, so the input is scanned just twice: to fit the bins and to
    count the rows per bin combination. The hundreds of boosting passes then run over these
    weighted combinations, whose number grows more slowly than the table.
    """

    def __init__(
        self, rows: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
    ) -> None:
        examples_df = rows.select(*input_cols, "label").fillna(0, list(input_cols))
        bucketizer = _fit_quantile_bins(examples_df, input_cols)
        counts_df = (
            bucketizer.transform(examples_df)
            .groupBy(*bucketizer.getOutputCols(), "label")
            .count()
        )
        assembler = VectorAssembler(
            inputCols=bucketizer.getOutputCols(), outputCol="features"
        )
        vectors_df = assembler.transform(
            _repartition_deterministically(checkpoint_to_shared_folder(counts_df))
        )
        self._stages = [bucketizer, assembler]
        # Clear the metadata so that bin indices are treated as continuous, not categorical.
        self._vectors = vectors_df.withMetadata("features", {})

    def fit(self, params: Boosting) -> Classifier:
        """Fit one classifier. The training set can be reused with different hyperparameters."""
        gbt = GBTClassifier(
            maxDepth=params.max_depth,
            maxIter=params.max_iter,
            maxBins=BINS + 1,
            weightCol="count",
            seed=SEED,
        )
        return Classifier(PipelineModel([*self._stages, gbt.fit(self._vectors)]))


def _nodes(debug_string: str, bin_limits: list[list[float]]) -> list[dict]:
    """Parse a tree's debug string into nodes with the fields of ``schemas.TREE_NODE_SCHEMA``."""
    nodes, parent_stack = [], []
    for node_index, (feature, bin_threshold, prediction) in enumerate(
        _DEBUG_STRING_NODE_PATTERN.findall(debug_string)
    ):
        node = {"feature": LEAF, "threshold": 0.0, "left_child": -1, "right_child": -1}
        node["prediction"] = float(prediction or 0)
        nodes.append(node)
        if feature:
            threshold = bin_limits[int(feature)][int(float(bin_threshold))]
            node.update(
                feature=int(feature), threshold=threshold, left_child=node_index + 1
            )
            parent_stack.append(node)
        elif parent_stack:
            parent_stack.pop()["right_child"] = node_index + 1
    return nodes


def _fit_quantile_bins(examples_df: DataFrame, input_cols: Sequence[str]) -> Bucketizer:
    """Fit approximate quantile bins. The minimum gets its own bin to preserve rare flags."""
    quantiles = approx_quantiles(examples_df, input_cols, BINS)
    if not quantiles:
        raise EmptyTrainingSetError("There are no labelled rows to train on")
    splits = [
        sorted(
            {
                -math.inf,
                *(math.nextafter(limit, math.inf) for limit in quantiles[name]),
                math.inf,
            }
        )
        for name in input_cols
    ]
    output_cols = [f"{name}_bin" for name in input_cols]
    return Bucketizer(
        splitsArray=splits, inputCols=list(input_cols), outputCols=output_cols
    )


def _repartition_deterministically(rows: DataFrame) -> DataFrame:
    """Hash-partition and sort by all columns, so that the same rows produce the same model."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    row_count = rows.count()
    target_parallelism = min(parallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    num_partitions = max(target_parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    return rows.repartition(num_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )
