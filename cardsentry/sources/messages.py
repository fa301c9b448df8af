"""JSON transaction messages: encoding rows for the topic and decoding them back.

Decoding parses each payload once into a VARIANT and inspects the type of
every field, so absent keys, JSON nulls, quoted numbers and wrong types are
told apart without a Python parser. Bare ``NaN`` tokens (written by some
producers for missing values) are read as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schema
from cardsentry.functions.columns import clean_double

MESSAGE_KEYS = ["id"] + schema.TABLE_FEATURES + [schema.LABEL]

# Decode reasons, in the order they are checked.
MALFORMED, ABSENT_KEY, NULL_ID, BAD_VALUE = "malformed", "absent_key", "null_id", "bad_value"
UNDEFINED_FEATURE = "undefined_feature"


def encode_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """(``key``, payload): each transactions row as one JSON object, nulls kept."""
    fields = [F.col("id").cast("long").alias("id")]
    for c in schema.TABLE_FEATURES:
        if c in schema.DOUBLE_FEATURES:
            fields.append(clean_double(c).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    fields.append(F.col(schema.LABEL).alias(schema.LABEL))
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col("id").alias(key), payload.alias("payload"))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def decode_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed message columns and ``error`` (NULL for a scorable message).

    Three narrow projections (fields, field kinds, typed values) keep each
    generated method small and let every field be extracted once.
    """
    keep = list(df.columns)
    text = F.col(payload)
    cleaned = F.when(text.contains("NaN"), F.regexp_replace(text, r"(:\s*)-?NaN(\s*[,}])", "$1null$2")).otherwise(text)
    # The parser stops after one value. As the only element of an array and as a field
    # of an object, a message parses only if nothing follows it. Without a bracket of its own
    # it cannot end the array early, so the array alone tells.
    item = F.try_parse_json(F.concat(F.lit("["), F.col("_clean"), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("_clean"), F.lit("}")))
    alone = F.col("_item").isNotNull() & (~F.col("_clean").contains("]") | field.isNotNull()) & F.expr("variant_get(_item, '$[1]')").isNull()
    value = F.when(alone, F.expr("variant_get(_item, '$[0]')"))
    # A filter on a decoded column would parse the message again for each mention of it, but
    # filters do not move below an explode: of one value, it keeps every row as it is.
    parsed = df.withColumn("_clean", cleaned).withColumn("_item", item).select(*keep, F.explode(F.array(value)).alias("_v"))
    # 1. One variant per key: SQL NULL when the key is absent, a variant null for JSON null.
    fields = parsed.select(
        *keep,
        (F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT")).alias("_obj"),
        *[F.expr(f"variant_get(_v, '$.{k}')").alias(f"_f_{k}") for k in MESSAGE_KEYS],
    )
    # 2. Presence, JSON type name and numeric value of each field.
    stats = []
    for k in MESSAGE_KEYS:
        f = F.col(f"_f_{k}")
        stats += [
            f.isNull().alias(f"_a_{k}"),
            F.coalesce(F.is_variant_null(f), F.lit(False)).alias(f"_n_{k}"),
            F.schema_of_variant(f).alias(f"_k_{k}"),
            F.try_variant_get(f, "$", "double").alias(f"_x_{k}"),
        ]
    id_text = F.try_variant_get(F.col("_f_id"), "$", "string").alias("_id_text")
    described = fields.select(*keep, "_obj", *stats, id_text)

    # 3. Typed values and the first failing rule.
    kind = {k: F.col(f"_k_{k}") for k in MESSAGE_KEYS}
    num = {k: F.col(f"_x_{k}") for k in MESSAGE_KEYS}
    id_int = kind["id"].isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    id_str = (kind["id"] == "STRING") & F.col("_id_text").rlike(r"^[0-9]+$")
    typed: dict[str, Column] = {
        "id": F.when(id_int | id_str, F.col("_id_text").try_cast("long"))
    }
    for k in schema.TABLE_FEATURES + [schema.LABEL]:
        n = num[k]
        is_num = _is_number(kind[k])
        if k in schema.BOOLEAN_FEATURES:
            typed[k] = F.when(kind[k] == "BOOLEAN", n == 1.0).when(is_num & n.isin(0.0, 1.0), n == 1.0)
        elif k in schema.INT_FEATURES or k == schema.LABEL:
            integral = is_num & (n == F.floor(n)) & (F.abs(n) <= 2147483647)
            typed[k] = F.when(integral, n.cast("int"))
        else:
            typed[k] = F.when(is_num & ~F.isnan(n), n)
    valued = described.select(
        *keep,
        "_obj",
        *[F.col(f"_a_{k}") for k in MESSAGE_KEYS],
        *[F.col(f"_n_{k}") for k in MESSAGE_KEYS],
        *[typed[k].alias(k) for k in MESSAGE_KEYS],
    )
    any_absent = F.greatest(*[F.col(f"_a_{k}") for k in ["id"] + schema.TABLE_FEATURES])
    any_bad = F.greatest(
        *[
            (~F.col(f"_a_{k}") & ~F.col(f"_n_{k}") & F.col(k).isNull())
            for k in MESSAGE_KEYS
        ]
    )
    error = (
        F.when(~F.col("_obj"), F.lit(MALFORMED))
        .when(any_absent, F.lit(ABSENT_KEY))
        .when(F.col("_n_id"), F.lit(NULL_ID))
        .when(any_bad, F.lit(BAD_VALUE))
    )
    return valued.select(
        *keep,
        *[F.when(F.col("_obj"), F.col(k)).alias(k) for k in MESSAGE_KEYS],
        error.alias("error"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed row per distinct (topic_partition, msg_offset) with its decode error."""
    distinct = messages.dropDuplicates(["topic_partition", "msg_offset"])
    out = decode_payload(distinct)
    cols = ["topic_partition", "msg_offset", "produced_at"] + MESSAGE_KEYS + ["error"]
    return out.select(*cols)
