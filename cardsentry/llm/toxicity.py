"""Toxicity by a chain of classifiers.

Categories are predicted one after another. Each category has a linear model on
the document's terms and on the probabilities of all categories before it. During
training those probabilities are out-of-fold predictions, so later models learn
from the errors that earlier ones make on unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.text_classes import fit_logistic, labelled_sample, telling_terms, terms, vectoriser
from cardsentry.session import reliable_checkpoint

MAX_ROWS = 30_000  # labelled documents that training looks at
MAX_TERMS = 3_000  # for each category
FOLDS = 3


def _with_features(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["marks", *earlier], outputCol="features").transform(rows)


def _with_probability(rows: DataFrame, model: LogisticRegressionModel | float, column: str) -> DataFrame:
    """A constant where a category had one class only."""
    if isinstance(model, float):
        return rows.withColumn(column, F.lit(model))
    scored = model.transform(rows)
    return scored.withColumn(column, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models by category, in order."""

    marks: CountVectorizerModel
    models: list[tuple[str, LogisticRegressionModel | float]]

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (all columns of each document) and ``p_<category>`` for each category.

        Null and empty texts have no terms and get the models' base rates. Every
        row is scored, repeated ones too.
        """
        rows = docs.select(F.struct("*").alias("row"), terms(F.col("text")).alias("terms"))
        rows, earlier = self.marks.transform(rows).drop("terms"), []
        for category, model in self.models:
            rows = _with_probability(_with_features(rows, earlier), model, f"p_{category}").drop("features")
            earlier.append(f"p_{category}")
        return rows.drop("marks")


def _fit(rows: DataFrame, category: str) -> LogisticRegressionModel | float:
    share = rows.agg(F.avg(category)).first()[0]
    if share is None or share in (0.0, 1.0):
        return float(share or 0.0)
    return fit_logistic(rows, "features", category)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = MAX_ROWS) -> ToxicityChain:
    """Fit a chain on labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a null
    in one of them are left out. Without labelled documents every probability is 0.
    """
    labels = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    sample = reliable_checkpoint(labelled_sample(docs, labels, max_rows))
    vocabulary = sorted({t for c in categories for t in telling_terms(sample, c, MAX_TERMS)})
    marks = vectoriser(vocabulary, "marks")
    rows = reliable_checkpoint(
        marks.transform(sample).drop("terms").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)))
    )
    models, earlier = [], []
    for category in categories:
        ready = _with_features(rows, earlier)
        models.append((category, _fit(ready, category)))
        if category != categories[-1]:
            held_out = [
                _with_probability(ready.where(F.col("fold") == fold), _fit(ready.where(F.col("fold") != fold), category), f"p_{category}")
                for fold in range(FOLDS)
            ]
            rows = reliable_checkpoint(reduce(DataFrame.unionByName, held_out).drop("features"))
            earlier.append(f"p_{category}")
    return ToxicityChain(marks, models)
