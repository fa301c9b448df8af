"""Allow and block rules for urls, found through the rarest word of each rule.

A site rule names a host and the start of a path; it fits the host and its subdomains.
A pattern rule is text with ``*`` for anything, found anywhere in the url between two
words. Each rule becomes a regular expression. To run only few of them on a url, every
rule is filed under one literal word that all its matches hold: the one that the fewest
urls have. A url's own words then fetch the rules that may match, and only those are run.
"""

from __future__ import annotations

import functools
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile("[A-Za-z0-9]+")
# Kinds of pages that hold no text worth keeping.
PATTERNS = [
    # gambling
    "casino", "free-bets", "betting", "poker", "slots", "lottery",
    # medicine sold by junk mail
    "cheap-pills", "viagra", "cialis", "online-pharmacy",
    # adult pages
    "adult", "porn", "xxx", "sex",
    # advertisements, trackers and link farms
    "ads", "adserver", "ad-click", "tracker", "ads-track", "spam", "spam-farm", "link-farm",
    # forms, shops and machine output
    "wp-login.php", "wp-admin", "/login", "/signup", "/cart/", "/checkout/", "sessionid=", "/calendar/*/print",
]


class Rule(NamedTuple):
    """``expression`` decides; ``words`` are lower-case words that every match holds.

    Of several rules that match, the one with the highest ``rank`` wins, then the first
    by name.
    """

    name: str
    verdict: str
    expression: str
    words: tuple[str, ...]
    rank: tuple[int, int]
    on_site: bool


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for ``host/path``, or for a whole host; the longest wins, and all win over patterns."""
    host, slash, path = site.partition("/")
    place = host.translate(_LOWER) + slash + path
    expression = rf"(?:[^/]*\.)?{re.escape(place)}" + ("" if slash else r"(?=/|\Z)")
    # A path may go on after its last letters, so these are no whole word.
    words = re.findall("[a-z0-9]+(?![a-z0-9]|$)", place.translate(_LOWER) + ("" if slash else "/"))
    return Rule(site, verdict, expression, tuple(words), (1, len(site)), True)


def pattern_rule(pattern: str, verdict: str = BLOCK) -> Rule:
    """A rule for urls that hold the pattern, in any case, not inside a longer word."""
    expression = ".*".join(map(re.escape, pattern.split("*")))
    before = "(?<![a-z0-9])" if _WORD.match(pattern) else ""
    after = "(?![a-z0-9])" if _WORD.match(pattern[-1:]) else ""
    words = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.translate(_LOWER))
    return Rule(pattern, verdict, f"(?ai:{before}{expression}{after})", tuple(words), (0, len(pattern)), False)


def _words(url: Column) -> Column:
    return F.array_distinct(F.split(F.translate(url, string.ascii_uppercase, string.ascii_lowercase), "[^a-z0-9]+"))


def word_counts(urls: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """In how many of the urls each word of the rules occurs; as many numbers as words at most."""
    spark = urls.sparkSession
    wanted = spark.createDataFrame([(w,) for w in sorted({w for rule in rules for w in rule.words})], "word string")
    found = urls.select(F.explode(_words(F.col("url"))).alias("word")).join(F.broadcast(wanted), "word", "left_semi")
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def file_rules(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str | None, list[Rule]]:
    """The rules by their rarest word; those without a whole word are under ``None``."""
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.words, key=lambda word: (counts.get(word, 0), word), default=None)].append(rule)
    return dict(filed)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both are empty without ``://``."""
    _, _, rest = (url or "").partition("://")
    place = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return host.translate(_LOWER), slash + path


def judge(pages: DataFrame, rules: list[Rule], default: str = ALLOW, key: str = "page_id") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``on_site`` and ``verdict`` of every page.

    ``rule`` is the winning rule's name and ``on_site`` whether it is a site rule; without a
    match both are null and the verdict is ``default``. Null urls and urls without ``://``
    have an empty host and path, so only patterns can match them. Repeated rows are
    judged each, and other columns are not read. The rules are sent to every task.
    """
    urls = pages.select(key, "url")
    filed = file_rules(rules, word_counts(urls, rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = functools.cache(lambda expression: re.compile(expression, re.S))

        def winner(url: str, place: str) -> Rule | None:
            words = {word.translate(_LOWER) for word in _WORD.findall(url)}
            candidates = [rule for word in (*words, None) for rule in filed.get(word, ())]
            # A site is matched from its start, a pattern anywhere.
            hits = [r for r in candidates if (compiled(r.expression).match(place) if r.on_site else compiled(r.expression).search(url))]
            return min(hits, key=lambda r: (-r.rank[0], -r.rank[1], r.name), default=None)

        for batch in batches:
            hosts, paths, names, kinds, verdicts = columns = [], [], [], [], []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = winner(url or "", host + path)
                hosts.append(host)
                paths.append(path)
                names.append(rule and rule.name)
                kinds.append(rule and rule.on_site)
                verdicts.append(rule.verdict if rule else default)
            types = [pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)], [key, "host", "path", "rule", "on_site", "verdict"]
            )

    result = T.StructType.fromDDL("host string, path string, rule string, on_site boolean, verdict string")
    return urls.mapInArrow(run, T.StructType([pages.schema[key], *result]))
