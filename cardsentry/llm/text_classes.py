"""Linear text classifiers on the terms that tell labelled classes apart."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
HASH_STEPS = 1_000_000


def _found(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def _with_stems(words: Column) -> Column:
    return F.concat(words, F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, 4)))))


# An array of one element names a value, so that it is computed once.


def terms(text: Column) -> Column:
    """Distinct lower-case words and symbol runs of a text, and first letters of words.

    A word's first four letters, marked ``^``, let unseen forms of a known stem count.
    """
    return F.transform(F.array(F.array_distinct(_found(text))), _with_stems)[0]


def terms_and_size(text: Column) -> Column:
    """:func:`terms`, and ``size``: how many words and symbol runs there are, repeated ones too."""
    named = F.transform(F.array(_found(text)), lambda words: F.struct(F.array_distinct(words).alias("words"), F.size(words).alias("size")))
    return F.transform(named, lambda x: F.struct(_with_stems(x["words"]).alias("terms"), x["size"].alias("size")))[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Terms and labels of about ``max_rows`` labelled documents, chosen by a hash of ``doc_id``.

    All labelled documents if there are fewer. The chosen labels are few enough to
    be broadcast, so the texts are not shuffled.
    """
    labels = labels.where("doc_id is not null").dropDuplicates(["doc_id"])
    share = max_rows / max(1, labels.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS)) < F.lit(int(share * HASH_STEPS) + 1)
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(labels.where(chosen)), "doc_id").withColumn("terms", terms(F.col("text"))).drop("text")


def telling_terms(sample: DataFrame, label: str, max_terms: int, min_docs: int = 3) -> list[str]:
    """The terms whose document frequency differs most between two groups.

    ``label`` is 0 or 1. Terms are ranked by the chi-square statistic of their
    presence; ties go to the smaller term.
    """
    n = sample.agg(F.count("*").alias("rows"), F.sum(label).alias("ones")).first()
    rows, ones = n["rows"] or 0, n["ones"] or 0
    if not 0 < ones < rows:
        return []
    counts = sample.select(label, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("n"), F.sum(label).cast("double").alias("k")
    )
    gap = F.col("k") - F.col("n") * (ones / rows)
    score = gap * gap * rows * rows / (F.col("n") * (rows - F.col("n") + 1) * ones * (rows - ones) / rows)
    best = counts.where(F.col("n") >= min_docs).select("term", score.alias("score"))
    return [r["term"] for r in best.orderBy(F.desc("score"), "term").limit(max_terms).collect()]


def vectoriser(vocabulary: list[str], output: str) -> CountVectorizerModel:
    """Marks which vocabulary terms a document has."""
    return CountVectorizerModel.from_vocabulary(
        vocabulary or ["^"], inputCol="terms", outputCol=output, binary=True
    )


def fit_logistic(rows: DataFrame, features: str, label: str) -> LogisticRegressionModel:
    """Logistic regression with an L1 penalty, which leaves most terms without weight."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=2e-4, elasticNetParam=1.0, maxIter=40
    ).fit(rows)
