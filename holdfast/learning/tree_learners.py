"""Hyperparameters for random forests and gradient-boosted trees, and their corresponding Spark ML estimators."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from holdfast import policy
from holdfast.learning.encoding import Encoding
from holdfast.schema import INPUTS

# Maximum tree depth supported by Spark ML. Used when no depth limit is set.
MAX_TREE_DEPTH = 30
# Memory budget for the split statistics aggregated in one pass. Kept low because several fits run concurrently.
SPLIT_STATS_MEMORY_MB = 32


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest of bootstrapped trees."""

    trees: int = 300
    depth: int | None = None
    min_leaf: int = 5
    balanced: bool = True
    regression: bool = False
    variables: tuple[str, ...] = INPUTS
    seed: int = policy.SEED

    @property
    def model_type(self) -> type[Model]:
        """The Spark ML class of the fitted model."""
        return (
            RandomForestRegressionModel
            if self.regression
            else RandomForestClassificationModel
        )

    def class_weights(self, encoding: Encoding) -> tuple[float, float]:
        """Return the weights for rows with a zero and a non-zero target."""
        return encoding.balanced_weights() if self.balanced else (1.0, 1.0)

    def estimator(self, encoding: Encoding) -> Estimator:
        """Build the Spark ML estimator. Each split considers sqrt(n) of the n features, or a third for regression."""
        return (RandomForestRegressor if self.regression else RandomForestClassifier)(
            numTrees=self.trees,
            maxDepth=self.depth or MAX_TREE_DEPTH,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="onethird" if self.regression else "sqrt",
            weightCol="weight",
            seed=self.seed,
            cacheNodeIds=True,
            maxMemoryInMB=SPLIT_STATS_MEMORY_MB,
        )


@dataclass(frozen=True)
class Boosted:
    """Hyperparameters for gradient-boosted trees with log loss. Churners are weighted by non-churners / churners."""

    trees: int = 300
    depth: int = 4
    min_leaf_weight: float = 1
    rate: float = 0.05
    subsample: float = 0.8
    variables: tuple[str, ...] = INPUTS
    seed: int = policy.SEED

    @property
    def model_type(self) -> type[Model]:
        """The Spark ML class of the fitted model."""
        return GBTClassificationModel

    def class_weights(self, encoding: Encoding) -> tuple[float, float]:
        """Return the class weights for non-churners and churners."""
        return 1.0, max(encoding.rows - encoding.target_sum, 1.0) / max(
            encoding.target_sum, 1.0
        )

    def estimator(self, encoding: Encoding) -> Estimator:
        """Build the Spark ML estimator, which takes the minimum leaf weight as a fraction of total training weight."""
        total_weight = encoding.rows + encoding.target_sum * (
            self.class_weights(encoding)[1] - 1
        )
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            minWeightFractionPerNode=min(
                self.min_leaf_weight / total_weight * (1 - 1e-9), 0.49
            ),
            stepSize=self.rate,
            subsamplingRate=self.subsample,
            weightCol="weight",
            seed=self.seed,
        )
