"""Ensembles of trees as stages of a ``pyspark.ml`` workflow.

``VotingTreesClassifier`` fits an ensemble; the ``VotingTreesModel`` that it returns scores rows, can be saved and loaded by
itself or as part of a ``Pipeline``, and gives the same scores afterwards.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.operators import sampling, scoring
from treevote.plans import experiments
from treevote.schema import DEFAULT_SEED, TreeParams

def _checked_features(rows: DataFrame, name: str) -> Column:
    """The features as an array of doubles; reading a null or NaN one is an error."""
    column = vector_to_array(name) if isinstance(rows.schema[name].dataType, VectorUDT) else F.col(name).cast("array<double>")
    complete = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.when(F.coalesce(complete, F.lit(False)), column).otherwise(F.raise_error(F.lit(f"column {name} holds a null or NaN feature")))


class _VotingTreesParams(HasFeaturesCol, HasLabelCol, HasSeed):
    rowIdCol = Param(Params._dummy(), "rowIdCol", "column of row numbers from 0, which deal rows to trees", TypeConverters.toString)
    numModels = Param(Params._dummy(), "numModels", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most edges from root to leaf", TypeConverters.toInt)
    maxNodes = Param(Params._dummy(), "maxNodes", "most leaves of a tree", TypeConverters.toInt)
    nodeSize = Param(Params._dummy(), "nodeSize", "fewest rows in a child", TypeConverters.toInt)
    sampling = Param(Params._dummy(), "sampling", "disjoint or bagged", TypeConverters.toString)
    fraction = Param(Params._dummy(), "fraction", "copies of a row per bagged tree; 0: one over the number of trees", TypeConverters.toFloat)
    aggregation = Param(Params._dummy(), "aggregation", "vote or mean", TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(
            featuresCol="features", labelCol="label", seed=DEFAULT_SEED, rowIdCol="row_id", numModels=10, maxDepth=20,
            maxNodes=100, nodeSize=5, sampling="disjoint", fraction=0.0, aggregation="vote",
        )


class VotingTreesClassifier(Estimator, _VotingTreesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an ensemble to rows with features (array or vector), a 0/1 label and a row number."""

    @keyword_only
    def __init__(self, **settings):
        """Settings by name: featuresCol, labelCol, rowIdCol, seed, numModels, maxDepth, maxNodes, nodeSize, sampling, fraction, aggregation."""
        super().__init__()
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> "VotingTreesModel":
        get = self.getOrDefault
        bagged = get("sampling") == "bagged"
        setting = experiments.TrainingSetting(
            get("numModels"),
            TreeParams(get("maxDepth"), get("maxNodes"), get("nodeSize")),
            get("sampling"),
            (get("fraction") or sampling.size_matched_fraction(get("numModels"))) if bagged else None,
            get("seed"),
        )
        experiments.Config(setting, get("aggregation"))
        label = F.col(get("labelCol"))
        rows = dataset.select(
            F.col(get("rowIdCol")).cast("long").alias("row_id"),
            F.when(label.isin(0, 1), label).otherwise(F.raise_error(F.lit("labels must be 0 or 1"))).cast("int").alias("label"),
            _checked_features(dataset, get("featuresCol")).alias("features"),
        )
        # Spreads the rows, and drops their order, which Spark cannot carry through the cached tables of tree growth.
        trained = experiments.train(rows.repartition("row_id"), [setting])
        return self._copyValues(VotingTreesModel(trained.models(dataset.sparkSession).drop("ensemble")))


class VotingTreesModel(Model, _VotingTreesParams, MLReadable, MLWritable):
    """A fitted ensemble. Adds score and prediction to rows and replaces columns of these names."""

    def __init__(self, trees: DataFrame | None = None):
        super().__init__()
        #: model_id, training_rows, depth and nodes of each tree.
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.drop("score", "prediction").withColumn("_features", _checked_features(dataset, self.getOrDefault("featuresCol")))
        members = self.trees.withColumn("_ensemble", F.lit(0))
        found = scoring.member_probabilities(rows, members, key="_ensemble", features="_features")
        return scoring.aggregate_scores(found, self.getOrDefault("aggregation")).select(*rows.drop("_features").columns, "score", "prediction")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: VotingTreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.trees.write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> VotingTreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = VotingTreesModel(self.sparkSession.read.parquet(f"{path}/trees"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
