"""The fraud model: gap filling, derived features and class-weighted boosted trees.

The fitted pipeline is a ``PipelineModel`` whose first two stages are
persistable Python stages made only of native column expressions, so scoring
runs entirely in the JVM (no Python UDF in the plan). Models are saved under a
registry folder by name and version, and can be loaded by path or by
(name, stage).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.functions.columns import clean_double, derived_features, round_half_even
from cardsentry.operators import boosting
from cardsentry.operators.ensemble import as_classifier
from cardsentry.operators.features import learn_fills
from cardsentry.operators.windows import as_of_literal
from cardsentry.session import run_folder
from cardsentry.sources.tables import path_exists

# Default boosted-tree settings: 200 trees of depth 5, learning rate 0.1, seed 42.
DEFAULT_PARAMS = {"n_estimators": 200, "max_depth": 5, "learning_rate": 0.1}
DEFAULT_SEED = 42
REASON_UNDEFINED = "undefined_feature"
# What the trees can be told; ``gamma`` is the least loss reduction of a split.
TREE_PARAMS = {
    "n_estimators", "best_trees", "max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight",
    "gamma", "reg_alpha", "reg_lambda",
}
# A derived ratio whose divisor is zero, as the trees see it.
UNDEFINED_RATIO = -1.0


class GapFiller(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns median fills for ``medianCols`` and mode fills for ``modeCols``."""

    medianCols = Param(Params._dummy(), "medianCols", "median-imputed columns", TypeConverters.toListString)
    modeCols = Param(Params._dummy(), "modeCols", "mode-imputed columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, medianCols=None, modeCols=None):
        super().__init__()
        self._setDefault(medianCols=list(schema.CONTINUOUS), modeCols=list(schema.CATEGORICAL))
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GapFillerModel":
        fills = learn_fills(
            dataset, self.getOrDefault(self.medianCols), self.getOrDefault(self.modeCols)
        )
        return GapFillerModel(fillsJson=json.dumps(fills, sort_keys=True))


class GapFillerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL and NaN in each learned column by its fill; output columns are doubles."""

    fillsJson = Param(Params._dummy(), "fillsJson", "fill value per column (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, fillsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict[str, float]:
        return json.loads(self.getOrDefault(self.fillsJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.fills()
        return dataset.withColumns(
            {c: F.coalesce(clean_double(c), F.lit(float(v))) for c, v in fills.items()}
        )


class DerivedFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds amount_per_item, high_amount, distance_velocity_ratio and is_young.

    The trees need a number everywhere, so a ratio whose divisor is zero becomes
    ``UNDEFINED_RATIO``, in fitting and in scoring alike.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ratios = ("amount_per_item", "distance_velocity_ratio")
        return derived_features(dataset).withColumns(
            {c: F.coalesce(F.col(c), F.lit(UNDEFINED_RATIO)) for c in ratios}
        )


def tree_settings(params: dict | None) -> dict:
    """All parameters of the trees, with defaults; fails on a name that has no meaning here.

    ``best_trees``, where a search has found it, takes the place of ``n_estimators``.
    """
    params = DEFAULT_PARAMS | {name: value for name, value in (params or {}).items() if value is not None}
    if unknown := params.keys() - TREE_PARAMS:
        raise ValueError(f"unknown parameters: {', '.join(sorted(unknown))}")
    trees = params.pop("best_trees", params["n_estimators"])
    return boosting.settings({**params, "n_estimators": max(1, int(trees))}, len(schema.MODEL_FEATURES))


def tree_rows(filler: GapFillerModel, rows: DataFrame, fold: int, role: Column, blocks: int) -> DataFrame:
    """Rows as the growing of trees takes them, with the gaps filled by ``filler``."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    features = F.array(*[F.col(c).cast("double") for c in schema.MODEL_FEATURES])
    return DerivedFeatures().transform(filler.transform(rows)).select(
        F.lit(fold).alias("fold"), block.alias("block"), role.alias("role"), F.col(schema.LABEL).alias("label"), features.alias("features")
    )


def check_classes(train: DataFrame) -> tuple[int, int]:
    """(negatives, positives) of the training rows; fails on a single class."""
    row = train.agg(
        F.count_if(F.col(schema.LABEL) == 0).alias("neg"), F.count_if(F.col(schema.LABEL) == 1).alias("pos")
    ).collect()[0]
    return both_classes(row["neg"], row["pos"])


def both_classes(negatives: int, positives: int) -> tuple[int, int]:
    """The two counts, unless one of them is zero."""
    if not negatives or not positives:
        raise ValueError(f"training rows hold a single class (negatives={negatives}, positives={positives})")
    return negatives, positives


def fit(train: DataFrame, params: dict | None = None, seed: int = DEFAULT_SEED) -> tuple[PipelineModel, float]:
    """Fit the whole pipeline on ``train``; returns the model and the positive-class weight.

    Fill values and trees are learned on every training row. The result is one ``PipelineModel``
    (gap filler, derived features, assembler, trees).
    """
    spark, folder = train.sparkSession, run_folder(train.sparkSession, "fit")
    settings = tree_settings(params)
    # Fills and bins take several passes, which would each join the training rows anew.
    train = train.select("id", schema.LABEL, *schema.RAW_FEATURES).persist()
    try:
        neg, pos = check_classes(train)
        filler = GapFiller().fit(train)
        rows = tree_rows(filler, train, 0, F.lit(boosting.GROW), boosting.blocks_for(neg + pos))
        edges = boosting.bin_edges(rows, len(schema.MODEL_FEATURES))
        boosting.pack(rows, edges).write.parquet(f"{folder}/rows")
    finally:
        train.unpersist()
    model = boosting.Model(0, 0, settings, seed, None)
    (model,) = boosting.grow(spark.read.parquet(f"{folder}/rows"), [model], {0: neg / pos})
    assembler = VectorAssembler(inputCols=schema.MODEL_FEATURES, outputCol="features", handleInvalid="keep")
    trees = as_classifier(spark, model.trees, edges, folder)
    return PipelineModel(stages=[filler, DerivedFeatures(), assembler, trees]), neg / pos


def fraud_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``p``: the model's unrounded fraud probability (JVM-side)."""
    scored = model.transform(rows)
    return scored.withColumn("p", vector_to_array(F.col("probability")).getItem(1)).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def score_records(
    model: PipelineModel,
    rows: DataFrame,
    threshold: float = 0.5,
    model_version: str = "unversioned",
    as_of=None,
    key: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """(prediction records, rejected rows) for transactions ``rows``.

    Probabilities are rounded half-even to 4 places; the flag uses the
    unrounded value. Rows with ``velocity_score = -1`` are rejected.
    """
    undefined = clean_double("velocity_score") == -1.0
    ok = rows.where(~F.coalesce(undefined, F.lit(False)))
    rejected = rows.where(F.coalesce(undefined, F.lit(False))).select(
        F.col(key).alias("transaction_id"), F.lit(REASON_UNDEFINED).alias("reason")
    )
    when = as_of_literal(as_of)
    scored = fraud_probability(model, ok).select(
        F.col(key).cast("long").alias("transaction_id"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), round_half_even(F.col("p"), 4))).alias("fraud_probability"),
        (F.col("p") >= F.lit(threshold)).alias("predicted_fraud"),
        F.lit(float(threshold)).alias("threshold"),
        F.lit(model_version).alias("model_version"),
        when.alias("predicted_at"),
    )
    return scored, rejected


class ModelRegistry:
    """Versioned model folders: ``<root>/<name>/<version>/`` plus stage pointers.

    Each version folder holds the saved ``PipelineModel`` under ``model/`` and a
    one-row ``meta/`` JSON table with parameters and metrics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self, prefix: str = "gbt") -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        return f"{prefix}-{stamp}-{uuid.uuid4().hex[:6]}"

    def model_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}/model"

    def save(self, model: PipelineModel, name: str, version: str, meta: dict) -> str:
        """Save a new version; an existing version folder is never replaced."""
        path = self.model_path(name, version)
        model.write().save(path)
        record = json.dumps({"name": name, "version": version, **meta}, default=str)
        self.spark.createDataFrame([(record,)], "meta string").coalesce(1).write.text(
            f"{self.root}/{name}/{version}/meta"
        )
        return path

    def meta(self, name: str, version: str) -> dict:
        rows = self.spark.read.text(f"{self.root}/{name}/{version}/meta").collect()
        return json.loads(rows[0]["value"])

    def promote(self, name: str, version: str, stage: str = "Production") -> None:
        """Record that ``version`` now serves ``stage``; earlier records are kept."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        self.spark.createDataFrame([(stamp, version)], "promoted_at string, version string").coalesce(1).write.json(
            f"{self.root}/{name}/stages/{stage}/{stamp}-{uuid.uuid4().hex[:6]}"
        )

    def has(self, name: str, stage: str = "Production") -> bool:
        """Whether any version was ever promoted to ``stage``."""
        return path_exists(self.spark, f"{self.root}/{name}/stages/{stage}")

    def version_of(self, name: str, stage: str = "Production") -> str:
        """The most recently promoted version of ``stage``."""
        records = self.spark.read.json(f"{self.root}/{name}/stages/{stage}/*")
        return records.orderBy(F.desc("promoted_at")).first()["version"]

    def load(self, name: str, stage: str = "Production") -> tuple[PipelineModel, str]:
        version = self.version_of(name, stage)
        return PipelineModel.load(self.model_path(name, version)), version

    @staticmethod
    def load_path(path: str) -> PipelineModel:
        return PipelineModel.load(path)
