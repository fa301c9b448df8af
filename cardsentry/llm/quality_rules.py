"""A ledger of quality-rule failures, with policies applied on top.

Every rule is evaluated once for each document. Its failure is one bit of
``failures``, beside the measurements it used. A policy is a set of bits, so a
new policy version, or the effect of dropping a rule, needs the ledger alone and
not the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Rule names in the order of their bits, with the condition under which each fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "n_words > 0 and (word_chars < 3 * n_words or word_chars > 10 * n_words)",
    "capitals": "100 * n_capitals > 50 * word_chars",
}
# Policy versions: the rules that each enforces.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines"],
    "v2": list(RULES),
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _count_without(text: Column, characters: str) -> Column:
    """How many of these characters the text has."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _covered_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                i.alias("at"),
            ),
        ),
    ).otherwise(F.expr("cast(array() as array<struct<hash: bigint, at: int>>)"))

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        twins = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twins, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    return bind(bind(F.sort_array(windows), repeated), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each whole text (0 for null texts).

    Words are runs without ASCII white space. Long texts take time in proportion
    to n log n of their words, and no text leaves its row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(
        F.split(trimmed, r"[ \t-\r]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    by_word = bind(
        words,
        lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _covered_words(w).alias("n_repeat_words")),
    )
    by_line = bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        ),
    )
    return docs.select(
        "doc_id",
        by_word.alias("by_word"),
        by_line.alias("by_line"),
        (F.length(text) - _count_without(text, SPACE)).cast("bigint").alias("word_chars"),
        _count_without(text, SYMBOLS).alias("n_symbols"),
        _count_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).select(
        "doc_id", "by_word.n_words", "word_chars", "n_symbols", "by_line.n_dup_lines",
        "by_word.n_repeat_words", "by_line.n_lines", "n_capitals",
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures``, a bit mask over ``RULES``, for every row."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(docs).withColumn("failures", mask)


def policy_mask(policy: str) -> int:
    """The bits that a policy version enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed``, ``failed_alone``.

    ``failed_alone`` counts the documents that dropping the rule would bring
    back. Rows are first counted by failure mask, of which there are few.
    """
    mask = policy_mask(policy)
    masks = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed_bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("failed_bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        masks.select("failed_bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed_bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
