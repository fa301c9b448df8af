"""Url rules, the filter audit and periodic runs against plain restatements. All rows are made up."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from cardsentry.llm import filter_audit, periodic_runs, url_filter
from tests.llm.odd_texts import WORDS, corpus, frame

WORD = r"[^\x20\x09-\x0D]+"


def failed_filters(text):
    words = re.findall(WORD, text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_filter_audit_matches_a_run_of_every_order(spark):
    rng = random.Random(4)
    rows = [(i, text, rng.choice([None, "", "web", "books"])) for i, text in corpus()]
    rows += [(i, "a copy " * 40, "web") for i in range(500, 540)] + [(None, "a copy " * 40, "web"), (500, "a copy " * 40, "web")]
    labels = {i: (rng.random() < 0.5, rng.random() < 0.3) for i, *_ in rows[::2] if i is not None}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, source string, n int, digest string").repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, True, True), (10**6, True, None)], "doc_id bigint, good boolean, toxic boolean")

    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = collections.defaultdict(list)
    for i, text, source in rows:
        failed = failed_filters(text or "") | {"E": i is not None and first[text or ""] < i}
        parts[source or ""].append((failed, *labels.get(i, (False, False))))
    want, removed = {}, collections.Counter()
    for part, members in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[0][name]]
                earlier = sum(m[0][name] for m in members) - len(gone)
                left = [m for m in left if not m[0][name]]
                alone = sum(m[0][name] and sum(m[0].values()) == 1 for m in members)
                removed[part, name] += len(gone)
                want[part, order, step] = (len(left), len(gone), earlier, alone, sum(m[1] for m in gone), sum(m[2] for m in gone))
    got = filter_audit.audit(filter_audit.failure_counts(docs, marks)).collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in got} == want
    assert all(r["shapley"] == removed[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert len(got) == len(parts) * 600
    assert filter_audit.audit(filter_audit.failure_counts(docs.where("doc_id < 0"), marks)).count() == 0


def test_sketch_clears_only_unique_texts(spark):
    texts = [f"text {i}" for i in range(3000)] + [f"text {i}" for i in range(0, 3000, 10)]
    rows = [(i, "", 0, hashlib.sha256(t.encode()).digest()) for i, t in enumerate(texts)]
    measured = spark.createDataFrame(rows, "doc_id bigint, part string, failures int, digest binary").repartition(7)
    left = {r["doc_id"] for r in filter_audit.possible_repeats(measured, len(rows)).collect()}
    copied = {i for i in range(3000) if i % 10 == 0} | set(range(3000, 3300))
    assert copied <= left and len(left - copied) < 300


def periodic_stretches(words):
    """Every run, by trying each period at each start."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i : end + q]
            smallest = not any(run[p:] == run[:-p] for p in range(1, q))
            if len(run) >= max(12, 2 * q) and smallest:
                found.append((i, len(run), q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_trial_of_every_period(spark):
    rng, texts = random.Random(6), [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 300, " \x1c y\x85 " * 9]
    for _ in range(300):
        words = [rng.choice(WORDS[: rng.choice([2, 4, 19])]) for _ in range(rng.randrange(120))]
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 30)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    got = {r["doc_id"]: r for r in periodic_runs.detect(frame(spark, list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        runs = periodic_stretches(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_summary_names_the_longest_run_and_handles_none(spark):
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    rows = [(1, [(0, 14, 3), (20, 15, 4), (40, 15, 2)], "left"), (2, [], "")]
    one, none = periodic_runs.summarise(spark.createDataFrame(rows, f"doc_id bigint, runs {runs}, collapsed string")).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (3, 20, 15, 4, 3750) and tuple(none)[1:6] == (0, None, None, None, None)
    assert one["runs_sha256"] == hashlib.sha256(b"0,14,3\n20,15,4\n40,15,2\n").hexdigest()
    assert none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.detect(frame(spark, [(1, "a")]).where("doc_id < 0")).count() == 0


def test_long_periodic_text_is_one_run():
    assert periodic_runs.find_runs(np.arange(100_000) % 700) == [(0, 100_000, 700)]
    assert periodic_runs.find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net": "block"}
URLS = [
    None, "", "com/", "http://", "http://example.com", "http://example.com/", "HTTPS://WWW.Example.COM/en/1?x=2#y", "http://example.com/EN/",
    "http://badexample.com/en/", "http://a.example.com/en/b", "http://a.com?/en/", "http://example.net/es/1", "http://example.net/esp/1",
    "http://example.net", "http://casino.example.org/", "http://casinos.example.org/", "http://x.org/a/CASINO-1", "casino", "http://x.org/ca no/é",
    "http://x.org/calm/5/one", "http://x.org/free/then/bets", "http://x.org/bets/free", "http://a://b.com/", "http://b.org//x://y", "http:///en/",
]


@pytest.mark.parametrize("counted", [True, False])
def test_url_rules_match_a_trial_of_every_rule(spark, counted):
    patterns = ["casino", "free*bets", "/calm/", "*é"]
    rules = [url_filter.site_rule(s, v) for s, v in SITES.items()] + [url_filter.pattern_rule(p) for p in patterns]
    rows = [(i, url, "x", "y") for i, url in enumerate(URLS * (1 if counted else 2))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, rule string").repartition(3)
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        url = URLS[r["page_id"] % len(URLS)] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        place = re.match("[^?#]*", rest)[0]
        host = re.match("[^/]*", place)[0].lower()
        path = place[len(host):]
        fits = [s for s in SITES if (host == s.split("/")[0] or host.endswith("." + s.split("/")[0])) and path.startswith(s[len(s.split("/")[0]):])]
        hits = [p for p in patterns if re.search({"casino": r"\bcasino\b", "free*bets": r"\bfree.*bets\b", "/calm/": "/calm/", "*é": "é"}[p], url, re.I)]
        rule = max(fits, key=len, default=None) or max(hits, key=len, default=None)
        verdict = SITES.get(rule, "block") if rule else "allow"
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict), url
    assert url_filter.judge(pages.where("page_id < 0"), rules).count() == 0


def test_rules_are_filed_under_their_rarest_word():
    rules = [url_filter.pattern_rule("big/rare"), url_filter.pattern_rule("no*word"), url_filter.site_rule("example.com/en", "block")]
    filed = url_filter.file_rules(rules, {"big": 9, "rare": 1, "example": 5, "com": 7})
    assert {word: [r.name for r in found] for word, found in filed.items()} == {"rare": ["big/rare"], None: ["no*word"], "example": ["example.com/en"]}
