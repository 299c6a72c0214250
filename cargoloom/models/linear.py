"""Train, save and load regularized MLlib linear models over a few low-cardinality features."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.session import cut_lineage
from cargoloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**14
# Regularization strength in pseudo-observations. Shrinks coefficients towards zero to reduce noise from rare values.
_PRIOR_ROWS = 3.0


@dataclass(frozen=True)
class Predictor:
    """A linear model defined by its label, features and output column.

    `label` is a SQL expression: boolean for classification, otherwise a non-negative number.
    Rows with a null label are excluded from training. Regression uses Huber loss for
    robustness to outliers. Features (`traits`) are hashed, so no vocabulary is needed and null
    or unseen values require no special handling. The optimizer stops when the improvement
    falls below `tolerance`, or with a warning after `max_iterations`.
    """

    output: str
    label: str
    is_probability: bool
    traits: Callable[[], dict[str, Column]]
    tolerance: float = 1e-4
    max_iterations: int = 200

    def train(self, df: DataFrame, warehouse: Warehouse) -> str:
        """Fit a model, save it to a new warehouse directory and return its path.

        Rows with identical features and label are first aggregated into one weighted row, so the input is read once
        and the cost per iteration does not grow with it. With no training data, the model always predicts 0.5.
        """
        examples = cut_lineage(self._weighted_examples(df))
        row_count = examples.agg(F.sum("weight")).first()[0]
        if not row_count:
            log.warning("There are no rows to learn %s from.", self.output)
            fallback_examples = df.sparkSession.range(2).selectExpr(
                "double(id) AS label", "1L AS weight"
            )
            examples = examples.unionByName(fallback_examples, allowMissingColumns=True)
            row_count = 2
        estimator = (
            LogisticRegression(family="binomial")
            if self.is_probability
            else LinearRegression(loss="huber")
        )
        estimator.setParams(
            weightCol="weight", regParam=_PRIOR_ROWS / row_count, standardization=False
        )
        model = (
            estimator.setTol(self.tolerance)
            .setMaxIter(self.max_iterations)
            .fit(self._hasher().transform(examples))
        )
        if model.summary.totalIterations >= self.max_iterations:
            log.warning(
                "The model of %s has not converged after %d iterations.",
                self.output,
                self.max_iterations,
            )
        path = warehouse.path(f"models/{self.output}-{uuid.uuid4().hex[:12]}")
        model.save(path)
        return path

    def load(self, model_path: str) -> Callable[[DataFrame], DataFrame]:
        """Load a saved model and return a scoring function that adds the output column to a DataFrame."""
        if self.is_probability:
            model, prediction = (
                LogisticRegressionModel.load(model_path),
                vector_to_array(F.col("probability"))[1],
            )
        else:
            model, prediction = LinearRegressionModel.load(model_path), F.greatest(
                "prediction", F.lit(0.0)
            )
        feature_columns = self._named_traits()
        hasher = self._hasher()

        def score(df: DataFrame) -> DataFrame:
            features_df = hasher.transform(df.withColumns(feature_columns))
            return model.transform(features_df).select(
                *df.columns, prediction.alias(self.output)
            )

        return score

    def _weighted_examples(self, df: DataFrame) -> DataFrame:
        feature_columns = self._named_traits()
        return (
            df.withColumns(
                {**feature_columns, "label": F.expr(f"double({self.label})")}
            )
            .filter("label IS NOT NULL")
            .groupBy(*feature_columns, "label")
            .agg(F.count("*").alias("weight"))
        )

    def _named_traits(self) -> dict[str, Column]:
        return {f"trait_{name}": value for name, value in self.traits().items()}

    def _hasher(self) -> FeatureHasher:
        return FeatureHasher(
            numFeatures=_NUM_FEATURES,
            inputCols=list(self._named_traits()),
            outputCol="features",
        )
