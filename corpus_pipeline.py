"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last one returns their token ids. Documents without an id pass
through: they count as near copies of nothing and no passage is cut from them. ``run``
writes each stage's result to the session's shared folder and goes on from there, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import byte_bpe, mixing, near_dedup, queries, repeats, toxicity
from cardsentry.session import configure, run_folder, ship_library


def _ready(spark: SparkSession) -> None:
    configure(spark)
    ship_library(spark)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier chain finds toxic."""
    _ready(spark)
    chain = toxicity.fit_chain(docs, queries.category_labels(spark, folder), queries.CATEGORIES)
    return chain.score(docs).where(F.col("p_toxic") < queries.TOXIC_FROM).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word shingles.

    A row that occurs again with the same id and text is kept once. Rows without an id
    are all kept.
    """
    _ready(spark)
    later = near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti")
    if not repeats.ids_repeat(docs):
        return kept
    once = kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
    return once.unionByName(kept.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents with nothing left go.

    Rows without an id keep all their text.
    """
    _ready(spark)
    others = [c for c in docs.columns if c != "text"]
    found = repeats.remove_repeats(docs, keep=[*others, F.col("text").isNull().alias("no_text")])
    whole = F.col("kept").cast("string")
    # A cut may split a character; its remains are dropped.
    cut = F.regexp_replace(F.make_valid_utf8(whole), "�+", "")
    is_cut = F.size("spans") > 0
    text = F.when(is_cut, cut).when(~F.col("row.no_text"), whole)
    kept = found.select("row", is_cut.alias("is_cut"), text.alias("text")).where("not is_cut or trim(text) <> ''")
    columns = {"text": F.col("text"), "n_chars": F.when(F.col("is_cut"), F.length("text")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[columns.get(c, F.col(f"row.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring good and poor text to their target shares of the tokens."""
    _ready(spark)
    mixed = mixing.mix(docs, queries.domain_labels(spark, folder), queries.DOMAIN_WEIGHTS)
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    _ready(spark)
    return byte_bpe.encode(docs, byte_bpe.load_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs, folder = queries.documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
