"""MLlib price models: training on pre-aggregated rows, scoring, saving and loading."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    explode,
    floor,
    lit,
    sqrt,
    struct,
    when,
)

from rooftree.config import DEFAULT_SEED
from rooftree.models.features import aggregate_by_features, count_rows, is_usable
from rooftree.schema import FEATURES, LABEL
from rooftree.sources.filesystem import list_child_names
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

EXAMPLES_PER_TASK = 25_000

# A tree with an empty bootstrap sample predicts 0. To avoid that, every training set is padded with this
# many copies of one aggregated row, each with a negligible weight compared to any real example.
_N_ANCHORS = 32
_ANCHOR_WEIGHT = 2.0**-30


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a random forest regressor."""

    n_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def estimator(self) -> RandomForestRegressor:
        """Create an MLlib estimator with these hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class PriceModel:
    """A fitted pipeline that stores its feature column names.

    If the training set was empty, the pipeline has no regression stage and predicts null.
    """

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> PriceModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature list, refusing to overwrite anything but a saved model."""
        if set(list_child_names(SparkSession.active(), path)) - {"metadata", "stages"}:
            raise FileExistsError(f"{path} holds something other than a saved model")
        self.pipeline.write().overwrite().save(path)

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @property
    def is_trained(self) -> bool:
        return len(self.pipeline.stages) > 1

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame; it is null where a feature is missing."""
        if not self.is_trained:
            return df.withColumn(output_col, lit(None).cast("double"))
        prediction = when(is_usable(df, self.features), col("_prediction"))
        return (
            self.pipeline.transform(df)
            .withColumn(output_col, prediction)
            .drop("_features", "_prediction")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the error reduction from the trees' splits.

        Importances are uniform if the model has no splits.
        """
        scores = (
            self.pipeline.stages[-1].featureImportances.toArray()
            if self.is_trained
            else []
        )
        if not any(scores):
            scores = [1 / len(self.features)] * len(self.features)
        return dict(zip(self.features, map(float, scores)))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed, weighted examples representing ``n_rows`` input rows, reusable across models."""

    examples: DataFrame
    features: Sequence[str]
    n_rows: int

    def fit(self, estimator: Predictor) -> PriceModel:
        """Fit any of MLlib's tree regressors."""
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol="_features", handleInvalid="keep"
        )
        if not self.n_rows:
            log.warning("there are no training rows, so the model predicts nothing")
            return PriceModel(PipelineModel([assembler]))
        estimator.setParams(
            featuresCol="_features",
            labelCol="label",
            weightCol="weight",
            predictionCol="_prediction",
        )
        return PriceModel(
            PipelineModel(
                [assembler, estimator.fit(assembler.transform(self.examples))]
            )
        )


def build_training_set(
    groups: DataFrame, features: Sequence[str] = FEATURES
) -> TrainingSet:
    """Prepare the output of ``aggregate_by_features`` for fitting trees. Feature binning is left to MLlib.

    A forest bootstraps individual examples, so a group of ``n`` rows is split into ``sqrt(n)`` examples
    that share its weight. The larger the group, the less its weight varies between trees.
    """
    # Sort so that random sampling does not depend on the row order after a shuffle.
    groups = checkpoint_rows(
        groups.select(*features, "label", "n_rows").sortWithinPartitions(
            *features, "label"
        )
    )
    n_examples = floor(sqrt("n_rows")).cast("int")
    n_rows, total_examples, anchor = groups.agg(
        count_rows(), F.sum(n_examples), F.min(struct("*"))
    ).first()
    examples = groups.withColumn(
        "weight", explode(array_repeat(col("n_rows") / n_examples, n_examples))
    )
    if not n_rows:
        return TrainingSet(examples, features, 0)
    padding = create_report_df(
        groups.sparkSession,
        [(*anchor, _ANCHOR_WEIGHT)] * _N_ANCHORS,
        examples.schema.toDDL(),
    )
    n_partitions = total_examples // EXAMPLES_PER_TASK + 1
    return TrainingSet(
        examples.union(padding.coalesce(1)).coalesce(n_partitions), features, n_rows
    )


def fit_forest(
    df: DataFrame,
    config: ForestConfig = ForestConfig(),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> PriceModel:
    """Fit a random forest on all usable rows, scanning the input once."""
    return build_training_set(aggregate_by_features(df, features, label), features).fit(
        config.estimator()
    )


def rmse(prediction: Column | str = "prediction", label: str = LABEL) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring rows where either value is null."""
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    error = prediction.cast("double") - col(label)
    return sqrt(avg(error * error))
