"""Mixing documents so that domains reach target shares of the tokens.

A document need not belong to one domain: a classifier fitted on a labelled table
gives each document a probability for every domain. Each document then gets a
rate, the expected number of times that it is kept. Rates are fitted by projected
gradient descent so that the expected tokens of each domain match its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.text_classes import fit_logistic, labelled_sample, telling_terms, terms_and_size, vectoriser
from cardsentry.session import run_folder

MAX_ROWS = 30_000  # labelled documents that the classifier looks at
MAX_TERMS = 2_000  # for each domain
STEPS = 60
TOLERANCE = 1e-4


def domain_posteriors(
    docs: DataFrame, labels: DataFrame, domains: list[str], max_rows: int = MAX_ROWS, keep: list[str] | None = None
) -> DataFrame:
    """``row`` (the columns in ``keep``, or all), ``n_tokens`` and ``posterior``, one probability per domain.

    Tokens are words and symbol runs. ``labels`` has ``doc_id`` and ``domain``. Domains without labelled documents get
    probability 0; if there is only one with any, it gets 1.
    """
    known = labels.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    sample = labelled_sample(docs, known, max_rows)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "domain-sample")
    sample.withColumn("label", number.cast("double")).write.parquet(f"{path}/terms")
    sample = spark.read.parquet(f"{path}/terms")
    present = sorted(int(r["label"]) for r in sample.select("label").distinct().collect())
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), terms_and_size(F.col("text")).alias("found")).select(
        "row", F.greatest(F.lit(1), "found.size").cast("double").alias("n_tokens"), "found.terms"
    )
    if len(present) < 2:
        only = present[0] if present else 0
        fixed = F.array(*[F.lit(float(i == only)) for i in range(len(domains))])
        return rows.drop("terms").withColumn("posterior", fixed)
    one = lambda i: sample.withColumn("one", (F.col("label") == i).cast("int"))
    # Of two domains, both have the same telling terms.
    ranked = present[:1] if len(present) == 2 else present
    vocabulary = sorted({t for i in ranked for t in telling_terms(one(i), "one", MAX_TERMS)})
    marks = vectoriser(vocabulary, "marks")
    index = F.array_position(F.array(*map(F.lit, map(float, present))), F.col("label")) - 1
    # Fitting reads its rows several times.
    marks.transform(sample).select("marks", index.cast("double").alias("label")).write.parquet(f"{path}/marks")
    model = fit_logistic(spark.read.parquet(f"{path}/marks"), "marks", "label")
    scored = model.setFeaturesCol("marks").transform(marks.transform(rows))
    found = vector_to_array("probability")
    spread = [found[present.index(i)] if i in present else F.lit(0.0) for i in range(len(domains))]
    return scored.select("row", "n_tokens", F.array(*spread).alias("posterior"))


def _rates(shares: np.ndarray, steps: np.ndarray, start: float) -> np.ndarray:
    """Replay the descent for these documents: one projected step for each past gradient."""
    rates = np.full(len(shares), start)
    for step in steps:
        rates = np.maximum(0.0, rates - shares @ step)
    return rates


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    """Domain probabilities of each document of a batch with (n_tokens, posterior)."""
    flat = batch.column("posterior").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def fit_rates(rows: DataFrame, weights: list[float]) -> tuple[np.ndarray, float]:
    """Descent steps and first rate for rows with ``n_tokens`` and ``posterior``.

    Minimises the squared gaps between each domain's expected tokens and its
    target over nonnegative rates. The domain with the largest weight keeps all its
    tokens, and the other targets follow from it. Every step sums the gaps over all
    documents; only one number per domain reaches the Spark driver. A document's
    rate follows from the steps, so rates are not stored in between.
    """
    d = len(weights)

    def expected(steps: np.ndarray, start: float) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(d)
            for batch in batches:
                shares = _shares(batch)
                sums += (batch.column("n_tokens").to_numpy() * _rates(shares, steps, start)) @ shares
            yield pa.RecordBatch.from_arrays([pa.array(range(d)), pa.array(sums)], ["domain", "tokens"])

        parts = rows.select("n_tokens", "posterior").mapInArrow(run, "domain bigint, tokens double")
        found = {r["domain"]: r["tokens"] for r in parts.groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()}
        return np.array([found.get(i, 0.0) for i in range(d)])

    have = expected(np.zeros((0, d)), 1.0)
    want = np.where(have > 0, np.array(weights, float), 0.0)
    if not want.sum():
        return np.zeros((0, d)), 1.0
    largest, total = int(want.argmax()), have.sum()
    target = want / want[largest] * have[largest] / total
    start, length, steps = float(target.sum()), 1.0, np.zeros((0, d))
    gap = have / total * start - target
    for _ in range(STEPS):
        if np.abs(gap).max() <= TOLERANCE * target.sum():
            break
        steps = np.vstack([steps, length * gap])
        moved = gap - (new := expected(steps, start) / total - target)
        # Barzilai-Borwein step length, from how far the last step moved the gaps.
        length = float(np.clip(length * (gap @ moved) / max(moved @ moved, 1e-30), 0.5, 1e3))
        gap = new
    return steps, start


def mix(
    docs: DataFrame, labels: DataFrame, weights: dict[str, float], seed: int = 7, keep: list[str] | None = None
) -> DataFrame:
    """``row`` (the columns in ``keep``, ``doc_id`` among them, or all), ``posterior``, ``rate`` and ``copies`` of every document.

    ``copies`` is the rate rounded up or down by a hash of ``doc_id``, so that it
    equals the rate on average and is the same in every run; without an id, the
    document's size and domains are hashed. Null and empty texts
    count one token. An empty table gives no rows.
    """
    spark, domains = docs.sparkSession, list(weights)
    path = run_folder(spark, "posteriors")
    domain_posteriors(docs, labels, domains, keep=keep).write.parquet(path)
    rows = spark.read.parquet(path)
    steps, start = fit_rates(rows, list(weights.values()))
    rate = F.lit(start)
    for step in steps.tolist():
        moved = sum((F.col("posterior")[i] * x for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - moved)
    drawn = F.when(F.col("row.doc_id").isNotNull(), F.xxhash64("row.doc_id", F.lit(seed)))
    drawn = F.coalesce(drawn, F.xxhash64("n_tokens", "posterior", F.lit(seed)))
    chance = F.pmod(drawn, F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("rate", rate).withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    )
