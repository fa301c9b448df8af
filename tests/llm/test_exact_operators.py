"""Corpus operators against plain restatements of what they compute."""

import collections
import os
import re
import tempfile

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm import (
    byte_bpe, graph, license_scan, near_dedup, quality_rules, repeats, sharding, token_store, vector_search,
)
from cardsentry.llm.license_texts import LICENSE_TEXTS
from tests.llm.odd_texts import corpus, frame

ROWS = corpus()
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, ROWS)


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, ROWS[:1]).where("doc_id < 0")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_quality_measurements_match_a_word_by_word_count(docs, none):
    want = {}
    for i, text in ROWS:
        words = re.findall(WORD, text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) for k in range(3) if windows[tuple(words[j : j + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        want[i] = (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    got = quality_rules.ledger(docs)
    assert by_id(got, "n_words", "word_chars", "n_repeat_words", "n_dup_lines") == want
    assert quality_rules.ledger(none).count() == 0


def test_ablation_counts_what_one_rule_alone_rejects(docs):
    rows = quality_rules.ledger(docs)
    masks = [r["failures"] & quality_rules.policy_mask("v2") for r in rows.collect()]
    for r in quality_rules.ablations(rows, "v2").collect():
        bit = 1 << list(quality_rules.RULES).index(r["rule"])
        assert (r["failed"], r["failed_alone"]) == (sum(bool(m & bit) for m in masks), masks.count(bit))


def test_byte_pairs_match_the_rank_library_and_decode_back(docs):
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))}
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.load_model()
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs, model), model), "token_ids", "decoded")
    for i, text in ROWS:
        assert np.frombuffer(got[i][0], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i][1]) == (text or "").encode()


def test_token_store_reads_back_what_the_library_encodes(spark, docs, none):
    definition = token_store.read_definition()
    library, at = Tokenizer.from_str(definition), 0
    library.encode_special_tokens = True
    path = tempfile.mkdtemp() + "/store"
    token_store.write(docs, path, definition)
    got = by_id(token_store.read(spark, path), "start", "token_ids")
    for i, text in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i][0], np.frombuffer(got[i][1], "<u4").tolist()) == (at, ids)
        at += len(ids)
    empty = tempfile.mkdtemp() + "/store"
    token_store.write(none, empty, definition)
    assert token_store.read(spark, empty).count() == 0


def test_codes_give_random_access():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3000, np.uint64).astype(np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    codes = token_store.pack(ids)
    assert (token_store.unpack(codes) == ids).all()
    assert [token_store.token_at(codes, i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert len(token_store.unpack(token_store.pack(ids[:0]))) == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, none, size):
    sets = {}
    for i, text in ROWS:
        words = re.findall(WORD.encode(), (text or "").encode().lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_dedup.near_duplicates(docs, shingle_size=size)
    assert by_id(got, "n_shingles", "component_id") == {i: (len(sets[i]), group[i]) for i in sets}
    if size == 5:
        assert near_dedup.near_duplicates(none).count() == 0


def test_repeats_match_a_scan_of_every_window(docs, none):
    seen, want = set(), {}
    for i, text in ROWS:
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                cut[start : start + 100] = True
            seen.add(window)
        want[i] = (np.frombuffer(data, np.uint8)[~cut].tobytes(), len(data))
    assert any(len(kept) < size for kept, size in want.values())
    assert {i: (bytes(k), n) for i, (k, n) in by_id(repeats.remove_repeats(docs), "kept", "n_bytes").items()} == want
    assert repeats.remove_repeats(none).count() == 0


def test_shards_have_the_smallest_largest_shard(spark, docs, none):
    rows = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("p"), F.octet_length(F.coalesce("text", F.lit(""))).alias("n")).collect()
    groups = collections.Counter()
    for r in rows:
        groups[r["p"]] += r["n"] + 1
    sizes = [groups[p] for p in sorted(groups)]

    def shards_needed(capacity):
        count, held = 1, 0
        for size in sizes:
            count, held = (count + 1, size) if held + size > capacity else (count, held + size)
        return count

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(c) <= 4)
    got = sharding.assign(docs, 4).collect()
    load, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(load.values()) == best and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign(none, 4).count() == 0


def test_exact_vector_search_and_its_ties(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 6)).astype(np.float32)
    points[::3] = points[0]  # many copies of one vector
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 6), (9003, [float("nan")] * 6), (9004, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = collections.defaultdict(list)
    for r in vector_search.nearest(table, F.col("vec_id") % 100 == 0, factor=1.0).orderBy("rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    exact = points.astype(float)
    for q in range(0, 1500, 100):
        scores = np.einsum("nd,d->n", exact, exact[q])
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        assert got[q] == order
    assert vector_search.nearest(table.where("vec_id > 9000"), F.lit(True)).count() == 0


def test_licenses_match_across_case_spelling_and_copyright_lines(spark):
    texts = dict(LICENSE_TEXTS[:5])
    rows = [
        (1, "Copyright (c) 2020 A. Person\n" + texts["MIT"].upper().replace(" ", "\n  ")),
        (2, texts["ISC"] + " and more"),
        (3, "Some prose.\nreleased under the mit licence\nMore prose."),
        (4, None), (5, "..."), (6, texts["Zlib"].replace("acknowledgment", "acknowledgement")),
    ]
    got = by_id(license_scan.scan(frame(spark, rows)), "license_id", "notices")
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: ("Zlib", [])}


def test_every_full_license_is_found_with_and_without_its_title(spark):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    texts = dict(LICENSE_TEXTS[:4])
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts[name.removesuffix(".txt")] = file.read()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} < set(texts)
    untitled = {"0BSD", "Zlib", "Unlicense"}
    rows, want = [], {}
    for name, text in texts.items():
        for form in (text, text if name in untitled else re.split(r"\n\s*\n", text.strip(), maxsplit=1)[1]):
            want[len(rows)] = (name.split("_")[0],)
            rows.append((len(rows), "Copyright (c) 2020 A. Person\n\n" + " \n".join(form.split("\n"))))
    assert by_id(license_scan.scan(frame(spark, rows)), "license_id") == want


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 30)}}
