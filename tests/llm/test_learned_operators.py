"""Classifier-based operators on made-up labelled texts, measured on held-out rows."""

import random

from pyspark.sql import functions as F

from cardsentry.llm import mixing, text_classes, toxicity

# "grubble" words stand for insults in these invented texts.
BAD = ["grubblish", "grubbler", "grubbled"]


def labelled(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 80))]
        toxic, poor = int(rng.random() < 0.2), int(rng.random() < 0.3)
        words += rng.sample(BAD, 2) * toxic + ["###", "|"] * poor
        rng.shuffle(words)
        rows.append((i, " ".join(words), poor, toxic))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, poor int, toxic int")
    return table.select("doc_id", "text", F.lit("x").alias("probability")), table.select("doc_id", "poor", "toxic")


def test_chain_finds_held_out_toxic_texts(spark):
    docs, labels = labelled(spark)
    chain = toxicity.fit_chain(docs, labels.where("doc_id % 3 > 0"), ["poor", "toxic"])
    scored = chain.score(docs).select("row.doc_id", "p_toxic").join(labels, "doc_id").where("doc_id % 3 = 0")
    right = scored.where("(p_toxic >= 0.5) = (toxic = 1)").count()
    assert right >= 0.97 * 200
    assert chain.score(docs).count() == 602 and chain.score(docs.limit(0)).count() == 0


def test_mixture_reaches_its_target_share(spark):
    docs, labels = labelled(spark)
    domains = labels.dropna().select("doc_id", F.when(F.col("poor") == 1, "poor").otherwise("good").alias("domain"))
    mixed = mixing.mix(docs, domains, {"good": 0.9, "poor": 0.1})
    sums = mixed.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[i]) for i in (0, 1)]).first()
    assert abs(sums[1] / (sums[0] + sums[1]) - 0.1) < 0.002
    assert mixed.where("rate < 0 or copies < 0").count() == 0
    assert mixing.mix(docs.limit(0), domains, {"good": 0.9, "poor": 0.1}).count() == 0


def test_terms_are_the_same_with_and_without_their_count(spark):
    rows = spark.createDataFrame([(None,), ("",), ("One two, one !! Twofold",)], "text string")
    both = text_classes.terms_and_size(rows.text)
    got = rows.select(text_classes.terms(rows.text).alias("a"), both["terms"].alias("b"), both["size"].alias("n")).collect()
    assert all(r["a"] == r["b"] for r in got)
    assert [r["n"] for r in got] == [0, 0, 6]
    assert got[2]["a"] == ["one", "two", ",", "!!", "twofold", "^one", "^two", "^,", "^!!", "^twof"]
