"""Train, persist and apply the crash classifier, an MLlib gradient-boosted tree model."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cached_property, lru_cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, when, xxhash64

from crosscurrent import files
from crosscurrent.functions.frames import require_columns
from crosscurrent.operators.auc import class_counts
from crosscurrent.operators.features import GOLD_FEATURES, live_feature_vector
from crosscurrent.operators.predictions import prediction_bands
from crosscurrent.operators.ranking import nth_by_hash
from crosscurrent.operators.trees import Tree, boosted_probability, parse_trees
from crosscurrent.session import checkpointed
from crosscurrent.signals import DAY_KEY

log = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_COMPLETE = "_COMPLETE"
_PARAMS_FILE = "boosting.json"
_MODEL_LOAD_ERRORS = (
    OSError,
    Py4JJavaError,
    PySparkException,
    LookupError,
    TypeError,
    ValueError,
)


@dataclass(frozen=True)
class Boosting:
    """GBT hyperparameters. Twelve rows per leaf approximate a minimum child weight of 3.

    MLlib subsamples rows per partition, so partitioning affects the fitted model. Training uses
    ``base_tasks`` plus one task per ``rows_per_task`` rows, regardless of cluster size.
    ``max_rows`` caps the training set by hash-based sampling; by default all rows are used.
    """

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_leaf_rows: int = 12
    seed: int = 42
    base_tasks: int = 4
    rows_per_task: int = 250_000
    max_rows: int | None = None

    def task_count(self, row_count: int) -> int:
        """Return the number of tasks used to train on ``row_count`` rows."""
        return self.base_tasks + row_count // self.rows_per_task

    def classifier(self) -> GBTClassifier:
        """Build an estimator that reads the ``features``, ``did_crash`` and ``weight`` columns."""
        return GBTClassifier(
            lossType="logistic",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(float(self.feature_sample)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            labelCol="did_crash",
            weightCol="weight",
        )


DEFAULT_BOOSTING_PARAMS = Boosting()


def _assemble_features(features: Sequence[str]) -> Column:
    """Build the ``features`` vector, replacing nulls with NaN. Faster than ``VectorAssembler``."""
    values = (coalesce(col(name).cast("double"), lit(math.nan)) for name in features)
    return array_to_vector(array(*values)).alias("features")


@dataclass(frozen=True)
class CrashModel:
    """A fitted classifier with its feature names and training hyperparameters."""

    pipeline: PipelineModel
    boosting: Boosting | None = None

    @property
    def assembler(self) -> VectorAssembler:
        """The pipeline stage that assembles the feature columns into the ``features`` vector."""
        return self.pipeline.stages[0]

    @property
    def features(self) -> list[str]:
        """The feature column names, in training order."""
        return self.assembler.getInputCols()

    @property
    def ensemble(self) -> GBTClassificationModel | None:
        """The tree ensemble, or None for a constant model trained on a single class."""
        last_stage = self.pipeline.stages[-1]
        return last_stage if isinstance(last_stage, GBTClassificationModel) else None

    @cached_property
    def _trees(self) -> list[Tree]:
        return parse_trees(self.ensemble)

    def predict(
        self, df: DataFrame, output_col: str = "crash_probability"
    ) -> DataFrame:
        """Add the crash probability as ``output_col``. Features are matched by name."""
        require_columns(df, self.features)
        if self.ensemble is not None:
            return df.select(
                "*", boosted_probability(self._trees, self.features).alias(output_col)
            )
        predictions_df = self.pipeline.stages[-1].transform(
            df.select(struct("*").alias("row"))
        )
        return predictions_df.select("row.*", col("probability").alias(output_col))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version under ``model_dir``, keeping earlier versions."""
        version_dir = (
            f"{model_dir}/{_VERSION_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        self.pipeline.write().session(spark).save(version_dir)
        if self.boosting is not None:
            files.write_text(
                spark,
                f"{version_dir}/{_PARAMS_FILE}",
                json.dumps(asdict(self.boosting)),
            )
        files.touch(spark, f"{version_dir}/{_COMPLETE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CrashModel:
        """Load the latest version in ``model_dir`` that has a completion marker."""
        return cls.load_version(spark, _find_latest_version(spark, model_dir))

    @classmethod
    def load_version(cls, spark: SparkSession, version_dir: str) -> CrashModel:
        """Load the model from a specific version directory."""
        pipeline = PipelineModel.read().session(spark).load(version_dir)
        params_path = f"{version_dir}/{_PARAMS_FILE}"
        if not files.exists(spark, params_path):
            return cls(pipeline)
        return cls(
            pipeline, Boosting(**json.loads(files.read_text(spark, params_path)))
        )


def _find_latest_version(spark: SparkSession, model_dir: str) -> str:
    for name in reversed(files.list_names(spark, model_dir)):
        version_dir = f"{model_dir}/{name}"
        if name.startswith(_VERSION_PREFIX) and files.is_file(
            spark, f"{version_dir}/{_COMPLETE}"
        ):
            return version_dir
    raise FileNotFoundError(f"No saved model in {model_dir}")


class LatestModelLoader:
    """Loads the latest saved model for a long-running job, caching it until the version changes."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark, self._folder = spark, model_dir
        self._load = lru_cache(maxsize=1)(partial(CrashModel.load_version, spark))

    def if_available(self) -> CrashModel | None:
        """Return the latest model, or None if it is missing or unreadable."""
        try:
            return self._load(_find_latest_version(self._spark, self._folder))
        except _MODEL_LOAD_ERRORS as error:
            log.warning("Going on without a crash model: %s", error)
            return None


def load_if_available(spark: SparkSession, model_dir: str) -> CrashModel | None:
    """Load the latest model in ``model_dir``, or return None if it is missing or unreadable."""
    return LatestModelLoader(spark, model_dir).if_available()


def _sample_by_hash(df: DataFrame, key: Sequence[str], limit: int | None) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes."""
    if limit is None or (row_count := df.count()) <= limit:
        return df
    key_hash = xxhash64(*key)
    return df.filter(
        key_hash
        < nth_by_hash(df.select(key_hash.alias("lot")), limit + 1, row_count).lot
    )


def estimate_cache_bytes(
    row_count: int, features: Sequence[str] = GOLD_FEATURES
) -> int:
    """Estimate the bytes cached during training: each row's bins, residual and recent margins."""
    return row_count * (4 * len(features) + 224)


def train_crash_model(
    train_df: DataFrame,
    features: Sequence[str] = GOLD_FEATURES,
    key: Sequence[str] = DAY_KEY,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> CrashModel:
    """Fit the classifier to ``did_crash``, upweighting crashes to balance the classes.

    Rows are hash-partitioned by ``key`` (or by features and label if it is empty), then sorted and
    checkpointed. Subsampling depends on row position, so this makes training reproducible across
    clusters and preserves row order after executor loss.
    """
    require_columns(train_df, [*features, *key, "did_crash"])
    assembler = VectorAssembler(
        inputCols=[*features], outputCol="features", handleInvalid="keep"
    )
    labelled_df = train_df.select(*key, *features, col("did_crash").cast("double"))
    key = key or labelled_df.columns
    labelled_df = _sample_by_hash(labelled_df, key, boosting.max_rows)
    positive_count, negative_count = labelled_df.agg(*class_counts()).first()
    if not (positive_count and negative_count):
        constant_sql = (
            f"SELECT *, double({min(positive_count, 1)}) AS probability FROM __THIS__"
        )
        return CrashModel(
            PipelineModel([assembler, SQLTransformer(statement=constant_sql)]), boosting
        )

    partitioned_df = labelled_df.repartition(
        boosting.task_count(positive_count + negative_count), *key
    )
    sorted_df = partitioned_df.sortWithinPartitions(*key)
    weight = when(col("did_crash") == 1, negative_count / positive_count).otherwise(1.0)
    examples_df = sorted_df.select(
        _assemble_features(features), "did_crash", weight.alias("weight")
    )
    ensemble = boosting.classifier().fit(checkpointed(examples_df))
    return CrashModel(PipelineModel([assembler, ensemble]), boosting)


def predict_crash(ticks: DataFrame, model: CrashModel | None) -> DataFrame:
    """Add ``crash_probability`` (null without a model) and prediction bands to scored ticks."""
    if model is None:
        return prediction_bands(
            ticks.withColumn("crash_probability", lit(None).cast("double"))
        )
    features_df = live_feature_vector(ticks.withColumn("tick", struct("*")))
    return prediction_bands(
        model.predict(features_df).select("tick.*", "crash_probability")
    )
