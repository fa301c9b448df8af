"""Small corpora made up for the tests: nulls, blanks, copies, long texts, odd spacing."""

import random

WORDS = "river stone amber quick lantern über façade 東京 don't we're x1 42 # | <b> end. , 🙂 naïve".split()


def corpus(seed=3, rows=60):
    """(doc_id, text) rows with exact copies, near copies, shared passages and empty texts."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.7) for _ in range(n))
    shared, base = text(60), text(80)
    made = [None, "", "   \n\t ", "one", "two words", "a" * 350, "-" * 101, "x \x1c y\x85z  \n\n  w", "<|endoftext|> plain"]
    for _ in range(rows):
        kind = rng.randrange(6)
        if kind == 0:
            made.append(base)
        elif kind == 1:
            words = base.split()
            for _ in range(rng.randrange(1, 12)):
                words[rng.randrange(len(words))] = "changed"
            made.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
        elif kind == 2:
            made.append(text(20) + "\n" + shared + "\n" + text(5))
        elif kind == 3:
            made.append("\n".join([text(6)] * 12))
        else:
            made.append(text(rng.randrange(1, 200)))
    made.append(text(20_000))
    return list(enumerate(made))


def frame(spark, rows):
    """The rows in several partitions, out of order, with extra columns of common names."""
    schema = "doc_id bigint, text string, n_tokens string, label string, features string, row int"
    return spark.createDataFrame([(*r, None, "x", "y", 1) for r in rows], schema).repartition(4)
