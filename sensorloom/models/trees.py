"""Tree ensembles for regression, built on Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.columns import require_columns
from sensorloom.operators.splits import DEFAULT_SEED
from sensorloom.sources import scratch, storage

DEFAULT_BOOSTED_TREES = 200
# Each level of each tree runs a Spark job, so extra partitions only help at about a million rows each or more.
DEFAULT_PARTITIONS = 4

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestRegressionModel, GBTRegressionModel)
}
_FEATURES_COL = "_features"


def build_random_forest(
    trees: int = 20, seed: int = DEFAULT_SEED
) -> RandomForestRegressor:
    """Build a random forest regressor with a maximum depth of 8."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=8, maxBins=64, featureSubsetStrategy="0.5", seed=seed
    )


def build_boosted_trees(
    trees: int = DEFAULT_BOOSTED_TREES,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> GBTRegressor:
    """Build a GBT regressor with squared error loss. Spark limits trees by depth only; depth 2 allows four leaves."""
    return GBTRegressor(
        maxIter=trees,
        stepSize=learning_rate,
        maxDepth=2,
        maxBins=64,
        lossType="squared",
        seed=seed,
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with its ordered features and the training means used to impute nulls.

    Spark ML samples per partition, so reproducing a model requires the same partition count as well as the same seed.
    """

    ensemble: RandomForestRegressionModel | GBTRegressionModel
    feature_means: dict[str, float]
    partitions: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        target_col: str,
        estimator: RandomForestRegressor | GBTRegressor,
        num_partitions: int = DEFAULT_PARTITIONS,
    ) -> TreeModel:
        """Fit the estimator on all rows. The result is deterministic regardless of input partitioning or cluster."""
        require_columns(df, [*feature_cols, target_col])
        # Cast to single precision to mask rounding differences caused by the order of partial sums.
        count, *means = df.agg(
            F.count("*"), *(F.avg(name).cast("float") for name in feature_cols)
        ).first()
        if not count:
            raise ValueError("There are no rows to fit the trees on")
        feature_means = {name: mean or 0.0 for name, mean in zip(feature_cols, means)}

        # Collapse duplicates into one weighted row to avoid partition skew.
        train_df = (
            df.groupBy(
                _build_feature_array(feature_means).alias(_FEATURES_COL),
                F.col(target_col).cast("double").alias("label"),
            )
            .count()
            .repartition(num_partitions, _FEATURES_COL, "label")
            .sortWithinPartitions(_FEATURES_COL, "label")
            .withColumn(_FEATURES_COL, array_to_vector(_FEATURES_COL))
        )
        scratch.enable_checkpoints(df.sparkSession)
        ensemble = estimator.fit(
            train_df,
            {estimator.featuresCol: _FEATURES_COL, estimator.weightCol: "count"},
        )
        return cls(ensemble, feature_means, num_partitions)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{model_dir}/features.json")
        return cls(
            _MODEL_TYPES[metadata.pop("type")]
            .read()
            .session(spark)
            .load(f"{model_dir}/ensemble"),
            **metadata,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the ensemble and its feature metadata."""
        self.ensemble.write().session(spark).save(f"{model_dir}/ensemble")
        metadata = {"feature_means": self.feature_means, "partitions": self.partitions}
        storage.write_json(
            spark,
            f"{model_dir}/features.json",
            {"type": type(self.ensemble).__name__, **metadata},
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        require_columns(df, self.feature_means)
        features_df = df.withColumn(
            _FEATURES_COL, array_to_vector(_build_feature_array(self.feature_means))
        )
        return self.ensemble.transform(features_df).drop(_FEATURES_COL)


def _build_feature_array(feature_means: dict[str, float]) -> Column:
    imputed_cols = [
        F.coalesce(name, F.lit(mean)) for name, mean in feature_means.items()
    ]
    # With no features, fall back to a constant so the trees can still learn the target mean.
    return F.array(*(imputed_cols or [F.lit(0.0)]))
