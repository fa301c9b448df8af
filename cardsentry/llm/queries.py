"""Corpus queries over the tables of one folder, as (spark, folder) calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    byte_bpe,
    filter_audit,
    license_scan,
    mixing,
    near_dedup,
    quality_rules,
    repeats,
    sharding,
    token_store,
    toxicity,
    url_filter,
    vector_search,
)
from cardsentry.session import run_folder

# The categories that the labels table holds, in chain order.
CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5
# Shares of the tokens that good and poor documents are to have.
DOMAIN_WEIGHTS = {"good": 0.97, "poor": 0.03}
POLICY = "v1"
# Sites whose pages are always taken or never, whatever else their urls hold.
SITES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``low_quality`` and ``toxic`` of the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence text, or name one in a line of their own?"""
    return license_scan.scan(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of each category for every document, and whether it counts as toxic."""
    docs = documents(spark, folder)
    chain = toxicity.fit_chain(docs, category_labels(spark, folder), CATEGORIES)
    columns = [F.col(f"p_{category}") for category in CATEGORIES]
    return chain.score(docs).select("row.doc_id", *columns, (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    rows = quality_rules.ledger(documents(spark, folder))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        (quality_rules.passes("base") & quality_rules.passes(POLICY)).alias("kept"),
        "failures", "n_lines", "n_capitals",
    )


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    model = byte_bpe.load_model(tokenizers)
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), model), model)
    return rows.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal size in bytes."""
    return sharding.assign(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words; the first of a group is kept.

    Documents without an id are in no group and are kept.
    """
    found = near_dedup.near_duplicates(documents(spark, folder), shingle_size=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left.

    Documents without an id are not compared and keep all their text.
    """
    return repeats.remove_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and number of copies with which every document enters the mixture."""
    mixed = mixing.mix(documents(spark, folder), domain_labels(spark, folder), DOMAIN_WEIGHTS, keep=["doc_id"])
    shares = [F.col("posterior")[i].alias(f"p_{domain}") for i, domain in enumerate(DOMAIN_WEIGHTS)]
    return mixed.select("row.doc_id", "n_tokens", *shares, "rate", "copies")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)


def store_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to a token store and describe what is read back."""
    path = run_folder(spark, "tokens")
    token_store.write(documents(spark, folder), path, token_store.read_definition(tokenizers))
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    wanted = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(filter_audit.failure_counts(documents(spark, folder), wanted))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page by its url: by the rule for its site, else by patterns."""
    rules = [url_filter.site_rule(site, verdict) for site, verdict in SITES]
    rules += [url_filter.pattern_rule(pattern) for pattern in url_filter.PATTERNS]
    judged = url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), rules)
    name = lambda on_site: F.when(F.col("on_site") == on_site, F.col("rule"))
    return judged.select("page_id", "host", "path", name(True).alias("rule"), "verdict", name(False).alias("pattern"))
