"""Repeated text found batch by batch is what one pass over all documents finds."""

import tempfile

from cardsentry.llm import repeats
from cardsentry.llm.repeat_index import RepeatIndex
from tests.llm.odd_texts import corpus, frame

ROWS = corpus(seed=5, rows=50)


def spans(found):
    return {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["spans"]]) for r in found.collect()}


def test_batches_find_what_one_pass_finds(spark):
    index, got = RepeatIndex(spark, tempfile.mkdtemp() + "/index"), {}
    bounds = [0, 9, 20, 20, 45, len(ROWS)]  # the third batch is empty
    orders = []
    for first, last in zip(bounds, bounds[1:]):
        batch = frame(spark, ROWS).where(f"doc_id >= {first} and doc_id < {last}")
        got |= spans(index.add(batch))
        orders.append([order for order, _ in index.levels()[1]])
    assert got == spans(repeats.remove_repeats(frame(spark, ROWS)))
    assert any(found for _, found in got.values())
    assert orders == [[0], [1], [1, 0], [2], [2, 0]]
