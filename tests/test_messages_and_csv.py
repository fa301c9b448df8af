"""Decoding made-up topic messages and parsing made-up CSV cells, odd ones included."""

import pytest

from cardsentry.sources import messages

FEATURES = ('"transaction_amount": 12.5, "hour_of_day": 3.0, "is_weekend": false, "num_items": 2.0, '
            '"customer_age": 40.0, "prev_transactions": 4.0, "distance_from_home": 7.5, "device_type": 1.0, '
            '"network_quality": 80.0, "is_first_transaction": 0, "store_type": 1.0, "velocity_score": 2.0')

# Invented payloads for the test, one per rule.
PAYLOADS = {
    "ok": '{"id": 11, ' + FEATURES + ', "is_fraud": 1.0}',
    "string_id": '{"id": "12", ' + FEATURES + '}',
    "nan_and_null": '{"id": 13, ' + FEATURES.replace('"customer_age": 40.0', '"customer_age": NaN')
    .replace('"store_type": 1.0', '"store_type": null') + ', "note": "café ☃"}',
    "truncated": '{"id": 14, "transaction_amount": 1',
    "empty": "",
    "blank": "   ",
    "array": "[1, 2, 3]",
    "absent": '{"id": 15, ' + FEATURES.replace('"hour_of_day": 3.0, ', "") + "}",
    "null_id": '{"id": null, ' + FEATURES + "}",
    "bad_int": '{"id": 16, ' + FEATURES.replace('"num_items": 2.0', '"num_items": 2.5') + "}",
    "bad_bool": '{"id": 17, ' + FEATURES.replace('"is_weekend": false', '"is_weekend": "yes"') + "}",
    "quoted_number": '{"id": 18, ' + FEATURES.replace('"transaction_amount": 12.5', '"transaction_amount": "12.5"') + "}",
}
EXPECTED = {
    "ok": None, "string_id": None, "nan_and_null": None, "truncated": "malformed", "empty": "malformed",
    "blank": "malformed", "array": "malformed", "absent": "absent_key", "null_id": "null_id",
    "bad_int": "bad_value", "bad_bool": "bad_value", "quoted_number": "bad_value",
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, "2025-03-01 00:00:00", p) for i, p in enumerate(PAYLOADS.values())]
    rows.append(rows[0])  # a redelivered offset
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, produced_at string, payload string")
    df = df.selectExpr("topic_partition", "msg_offset", "CAST(produced_at AS TIMESTAMP) AS produced_at", "payload")
    out = messages.decode_messages(df).collect()
    names = list(PAYLOADS)
    return {names[r["msg_offset"]]: r for r in out}, len(out)


def test_each_rule(decoded):
    rows, n = decoded
    assert n == len(PAYLOADS)
    for name, want in EXPECTED.items():
        assert rows[name]["error"] == want, name


def test_typed_values(decoded):
    rows, _ = decoded
    ok = rows["ok"]
    assert ok["id"] == 11 and ok["num_items"] == 2 and ok["is_first_transaction"] is False and ok["is_fraud"] == 1
    assert rows["string_id"]["id"] == 12 and rows["string_id"]["is_fraud"] is None
    assert rows["nan_and_null"]["customer_age"] is None and rows["nan_and_null"]["store_type"] is None
    assert rows["truncated"]["id"] is None


def test_encode_then_decode_round_trips(spark, sf0001):
    from cardsentry.sources.tables import transactions

    tx = transactions(spark, sf0001)
    enc = messages.encode_rows(tx).selectExpr(
        "0 AS topic_partition", "id AS msg_offset", "current_timestamp() AS produced_at", "payload"
    )
    back = messages.decode_messages(enc)
    assert back.where("error IS NOT NULL").count() == 0
    got = back.select("id", "num_items", "is_weekend", "velocity_score").alias("b")
    want = tx.select("id", "num_items", "is_weekend", "velocity_score").alias("t")
    joined = got.join(want, "id")
    assert joined.count() == tx.count()
    for c in ("num_items", "is_weekend"):
        assert joined.where(~joined[f"b.{c}"].eqNullSafe(joined[f"t.{c}"])).count() == 0


CELLS = [
    (" 1.5e+02 ", "transaction_amount", 150.0, False),
    ("150", "transaction_amount", 150.0, False),
    ("abc", "transaction_amount", None, True),
    ("1,5", "transaction_amount", None, True),
    ("１２", "transaction_amount", None, True),
    ("inf", "transaction_amount", None, True),
    ("1e999", "transaction_amount", None, True),
    ("NA", "transaction_amount", None, False),
    ("<NA>", "transaction_amount", None, False),
    ("3.0", "num_items", 3, False),
    ("3.5", "num_items", None, True),
    ("True", "is_weekend", True, False),
    ("1.0", "is_weekend", True, False),
    ("0", "is_weekend", False, False),
    ("2", "is_weekend", None, True),
]


def test_a_filter_on_decoded_columns_does_not_parse_messages_again(spark):
    # Payloads made up for the test: sound, followed by more text, closing the array early, with a bare NaN.
    sound = '{"id": 7, "note": "a ] b"}'
    payloads = [sound, sound + " x", sound + "]", sound + ", 1", '{"id": 8, "velocity_score": NaN}', '{"id": 9} ] [']
    decoded = messages.decode_payload(spark.createDataFrame([(p,) for p in payloads], "payload string"))
    found = decoded.where("id is not null")
    assert sorted(r["id"] for r in found.collect()) == [7, 8]
    assert decoded.where("error = 'malformed'").count() == 4
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2
