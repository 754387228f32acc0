"""Model registry for training runs, model versions, stages and serialized trees."""

import re
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimloom.operators.trees import LEAF, TreeEnsemble, Trees
from claimloom.plans.classifier import Classifier
from claimloom.schemas import (
    DOUBLE,
    INT,
    LONG,
    MODEL_INPUTS,
    MODEL_TREE_SCHEMA,
    MODEL_VERSION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimloom.sources.files import Folder
from claimloom.sources.tables import (
    AppendTable,
    VersionedTable,
    table_exists,
    create_empty_df,
    read_table,
    create_single_row_df,
    table_path,
)

MODEL_NAME = "claim-risk"
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"
PRODUCTION_URI = f"models:/{MODEL_NAME}/{PRODUCTION}"

TRAINING_RUN_SCHEMA = build_schema(
    run_id=LONG,
    purpose=STRING,
    created_ts=TIMESTAMP,
    model_type=STRING,
    max_depth=INT,
    max_iter=INT,
    auc=DOUBLE,
    model_path=STRING,
)


class ModelNotFoundError(LookupError):
    """Raised when a model version or its artifacts are missing from the registry."""


class ModelRegistry:
    """A registry backed by the ``model_versions``, ``model_trees`` and ``training_runs`` tables.

    Any directory of plain Parquet tables with these names can be read; use ``copy_to`` to get a
    writable copy. A version is committed only after all of its artifacts, so an interrupted job
    never leaves a version that cannot be loaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = VersionedTable(spark, table_path(path, "model_versions"))
        self._trees = AppendTable(
            spark, table_path(path, "model_trees"), MODEL_TREE_SCHEMA
        )
        self._runs = AppendTable(
            spark, table_path(path, "training_runs"), TRAINING_RUN_SCHEMA
        )
        self._last_loaded: tuple[int, Trees] | None = None

    def versions(self) -> DataFrame:
        """Return one row per model version."""
        path = self._versions.folder.path
        if not table_exists(self.spark, path):
            return create_empty_df(self.spark, MODEL_VERSION_SCHEMA)
        return read_table(self.spark, path)

    def trees(self) -> DataFrame:
        """Return one row per stored tree."""
        return self._trees.read()

    def runs(self) -> DataFrame:
        """Return one row per training run, including runs never registered as a version."""
        return self._runs.read()

    def copy_to(self, path: str) -> "ModelRegistry":
        """Return a writable registry at ``path``, copying this one if none exists there yet."""
        copy = ModelRegistry(self.spark, path)
        if not copy._versions.version():
            for source, target in (
                (self._trees, copy._trees),
                (self._runs, copy._runs),
            ):
                if source.folder.exists():
                    target.append(source.read(), "copied")
            copy._versions.replace(self.versions())
        return copy

    def highest(self, name: str, stage: str | None = None) -> Row:
        """Return the model's latest version, optionally filtered by stage."""
        return self._highest(name, col("stage") == stage if stage else lit(True), stage)

    def resolve(self, uri: str) -> Row:
        """The version that ``models:/NAME/NUMBER`` or ``models:/NAME/STAGE`` stands for."""
        name, version_or_stage = parse_model_uri(uri)
        if re.fullmatch("[0-9]{1,9}", version_or_stage):
            return self._highest(
                name, col("version_no") == int(version_or_stage), version_or_stage
            )
        return self.highest(name, version_or_stage)

    def _highest(
        self, name: str, condition: Column, version_or_stage: str | None
    ) -> Row:
        versions = self.versions().filter((col("model_name") == name) & condition)
        version = versions.orderBy(desc("version_no"), desc("run_id")).first()
        if version is None:
            raise ModelNotFoundError(
                f"Model {name} has no version {version_or_stage or 'at all'}"
            )
        return version

    def ensemble(self, run_id: int) -> Trees:
        """Load a run's tree ensemble, caching the last one for reuse across micro-batches."""
        if self._last_loaded is None or self._last_loaded[0] != run_id:
            loaded = TreeEnsemble.load(
                self.trees().filter(col("run_id") == run_id), MODEL_INPUTS
            )
            if loaded is None:
                raise ModelNotFoundError(f"Run {run_id} has no stored trees")
            self._last_loaded = (run_id, loaded)
        return self._last_loaded[1]

    def production(self, name: str = MODEL_NAME) -> Trees:
        """Load the tree ensemble of the model's latest Production version."""
        return self.ensemble(self.highest(name, PRODUCTION).run_id)

    def classifier(self, run_id: int) -> Classifier:
        """Load the Spark ML pipeline saved by a run."""
        return Classifier(PipelineModel.load(self._model_path(run_id)))

    def run_table(self, run_id: int, name: str) -> DataFrame:
        """Read a table saved alongside a run's model."""
        return self.spark.read.parquet(f"{self._model_path(run_id)}/tables/{name}")

    def _model_path(self, run_id: int) -> str:
        run = self.runs().filter(col("run_id") == run_id).first()
        if run is None:
            raise ModelNotFoundError(f"Run {run_id} has no saved pipeline")
        return run.model_path

    def record_run(
        self,
        purpose: str,
        classifier: Classifier,
        auc: float | None,
        **tables: DataFrame,
    ) -> dict:
        """Save a model with its hyperparameters, AUC and any tables used to derive its inputs."""
        run_id = uuid.uuid4().int % 2**62
        model_dir = self.folder / f"models/{run_id}"
        classifier.pipeline.save(model_dir.path)
        for name, df in tables.items():
            df.write.parquet(f"{model_dir.path}/tables/{name}")
        run = {
            "run_id": run_id,
            "purpose": purpose,
            "created_ts": datetime.now(timezone.utc),
            "model_type": "GBTClassifier",
            "max_depth": classifier.boosting.max_depth,
            "max_iter": classifier.boosting.max_iter,
            "auc": auc,
            "model_path": model_dir.path,
        }
        self._runs.append(
            create_single_row_df(self.spark, TRAINING_RUN_SCHEMA, **run), str(run_id)
        )
        return run

    def register(self, name: str, classifier: Classifier, auc: float | None) -> int:
        """Register a fitted model as a new unstaged version and return its version number."""
        if classifier.inputs != MODEL_INPUTS:
            raise ValueError("Only a model of the standard inputs can be served")
        run = self.record_run(name, classifier, auc)
        self._trees.append(
            _load_saved_trees(self.spark, run, classifier), str(run["run_id"])
        )
        versions = self.versions()
        max_version = (
            versions.filter(col("model_name") == name)
            .agg(F.max("version_no"))
            .first()[0]
        )
        version_no = (max_version or 0) + 1
        new_version = create_single_row_df(
            self.spark,
            MODEL_VERSION_SCHEMA,
            **run,
            model_name=name,
            version_no=version_no,
            stage=UNSTAGED,
        )
        self._versions.replace(versions.unionByName(new_version).coalesce(1))
        return version_no

    def promote_highest(self, name: str, promoted_at: datetime | None = None) -> int:
        """Promote the model's latest version to Production and return its version number."""
        version = self.highest(name)
        self.promote(
            self.versions().filter(col("run_id") == version.run_id), promoted_at
        )
        return version.version_no

    def promote(
        self, target_versions: DataFrame, promoted_at: datetime | None = None
    ) -> None:
        """Promote versions (at most one per model) to Production and archive those they replace.

        Both changes are committed atomically, so readers always see one Production version.
        """
        targets = target_versions.select("model_name", col("run_id").alias("winner"))
        is_target = col("run_id") == col("winner")
        is_production = col("stage") == PRODUCTION
        stage = (
            when(is_target, PRODUCTION)
            .when(~is_target & is_production, ARCHIVED)
            .otherwise(col("stage"))
        )
        promoted_ts = when(
            is_target & ~is_production, lit(promoted_at or datetime.now(timezone.utc))
        )
        updates = {"stage": stage, "promoted_ts": coalesce(promoted_ts, "promoted_ts")}
        updated = (
            self.versions().join(targets, "model_name", "left").withColumns(updates)
        )
        self._versions.replace(updated.select(*MODEL_VERSION_SCHEMA.names))


def parse_model_uri(uri: str) -> tuple[str, str]:
    """Parse a model URI into the model name and a version number or stage."""
    if not (parts := re.fullmatch("models:/(.+)/([^/]+)", uri)):
        raise ValueError(
            f"Expected models:/NAME/NUMBER or models:/NAME/STAGE, not {uri!r}"
        )
    return parts[1], parts[2]


def copy_registry(spark: SparkSession, source: str, registry: str) -> None:
    """Initialize a model registry from a directory of version and tree tables."""
    ModelRegistry(spark, source).copy_to(registry)


def get_production_intervals(versions: DataFrame) -> DataFrame:
    """Return every promoted version with its Production interval, ``since`` to ``until``.

    An interval ends at the model's next promotion; ``until`` is null for the latest one.
    """
    window = Window.partitionBy("model_name").orderBy("promoted_ts", "version_no")
    interval = {"since": col("promoted_ts"), "until": lead("promoted_ts").over(window)}
    return versions.dropna(subset="promoted_ts").withColumns(interval)


def _load_saved_trees(
    spark: SparkSession, run: dict, classifier: Classifier
) -> DataFrame:
    """Load a saved pipeline as tree table rows, converting bin splits to value thresholds."""
    nodes = spark.read.parquet(f"{run['model_path']}/stages/*/data").select(
        "treeID", "nodeData.*"
    )
    feature = when(col("leftChild") >= 0, col("split.featureIndex"))
    last_left_bin = get("split.leftCategoriesOrThreshold", 0).cast("int")
    threshold = get(get(lit(classifier.bin_limits), feature), last_left_bin)
    node = struct(
        coalesce(feature, lit(LEAF)).alias("feature"),
        coalesce(threshold, lit(0.0)).alias("threshold"),
        col("leftChild").alias("left_child"),
        col("rightChild").alias("right_child"),
        "prediction",
    )
    sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))["node"]
    trees = nodes.groupBy(col("treeID").alias("tree_no")).agg(
        sorted_nodes.alias("nodes")
    )
    run_id = lit(run["run_id"]).cast("long")
    weights = lit(classifier.pipeline.stages[-1].treeWeights)
    return trees.withColumns(
        {
            "tree_id": xxhash64(run_id, "tree_no"),
            "run_id": run_id,
            "weight": get(weights, col("tree_no")),
        }
    )
