"""The eight model presets and the feature stages they use.

Each preset is a ``pyspark.ml`` estimator with the settings of the model
search; anything not named keeps Spark's default (trees: depth 5, 32 bins;
forests: 20 trees; linear models: standardized channels). Fitting happens in
MLlib, distributed over the staged training set; only the fitted model, a few
kilobytes to megabytes, is held by the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42

CLASSIFIERS = frozenset({"tree_classifier", "forest_classifier", "logistic"})
MODEL_NAMES = (
    "gbt",
    "tree_classifier",
    "tree_regressor",
    "forest_regressor",
    "forest_classifier",
    "linear",
    "logistic",
    "fm",
)

# Categorical-channel limits of the indexer stage: a channel with at most
# this many distinct values is re-coded as categorical.
INDEX_LIMITS = {"gbt": 4, "tree_regressor": 24}


def estimator(name: str, features: str = "features", seed: int = SEED, **overrides) -> Estimator:
    """The preset estimator ``name`` reading ``features`` and ``label``."""
    common = {"featuresCol": features, "labelCol": "label", "predictionCol": "prediction"}
    if name == "gbt":
        est = GBTRegressor(maxIter=1, maxBins=32, seed=seed, **common)
    elif name == "tree_classifier":
        est = DecisionTreeClassifier(seed=seed, **common)
    elif name == "tree_regressor":
        # A deep tree is grown in many passes; with cached node ids none of them sends the whole tree or walks it again.
        est = DecisionTreeRegressor(maxBins=32, maxDepth=30, minInstancesPerNode=16, cacheNodeIds=True, seed=seed, **common)
    elif name == "forest_regressor":
        est = RandomForestRegressor(seed=seed, **common)
    elif name == "forest_classifier":
        est = RandomForestClassifier(seed=seed, **common)
    elif name == "linear":
        est = LinearRegression(maxIter=60, regParam=0.01, elasticNetParam=0.08, **common)
    elif name == "logistic":
        est = LogisticRegression(maxIter=60, regParam=0.01, elasticNetParam=0.08, family="multinomial", **common)
    elif name == "fm":
        est = FMRegressor(stepSize=0.04, seed=seed, **common)
    else:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    if overrides:
        est.setParams(**overrides)
    return est


def with_features(df: DataFrame, channels: str = "channels") -> DataFrame:
    """Add the dense ``features`` vector built from the channel array (JVM-side).

    Adding 0.0 turns -0.0 into 0.0, so the indexer counts them as one value.
    """
    return df.withColumn("features", array_to_vector(F.transform(channels, lambda x: x + F.lit(0.0))))


def fit_indexer(fit_df: DataFrame, max_categories: int, handle_invalid: str = "error") -> Transformer:
    """Fit the categorical-channel indexer on ``fit_df``'s ``features``."""
    return VectorIndexer(
        inputCol="features", outputCol="indexedFeatures", maxCategories=max_categories, handleInvalid=handle_invalid
    ).fit(fit_df)


def fit_minmax(fit_df: DataFrame) -> Transformer:
    return MinMaxScaler(inputCol="features", outputCol="scaledFeatures").fit(fit_df)


def fit_standard(fit_df: DataFrame) -> Transformer:
    return StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=True, withStd=True).fit(fit_df)


def l1_normalizer() -> Transformer:
    return Normalizer(inputCol="features", outputCol="scaledFeatures", p=1.0)


def fit_with_stage(
    name: str, train: DataFrame, stage: Transformer | None = None, seed: int = SEED, **overrides
) -> PipelineModel:
    """Fit ``name`` on ``train``, after an already fitted feature ``stage`` if given."""
    if stage is None:
        return Pipeline(stages=[estimator(name, "features", seed, **overrides)]).fit(train)
    out_col = stage.getOutputCol()
    return Pipeline(stages=[stage, estimator(name, out_col, seed, **overrides)]).fit(train)
