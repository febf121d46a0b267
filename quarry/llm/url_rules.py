"""Allow and block rules for web addresses, looked up by their rarest word.

Rules see ``host/path``: the part of an address from after ``://`` up to its
query or fragment, with the host in lower case. There are two kinds:

* A site rule, like ``example.org/blog/``, fits addresses on that host or one
  of its subdomains whose path begins like the rule's.
* A pattern, like ``^casino^`` or ``/tag/*/feed^``, may fit anywhere, in any
  letter case. ``*`` stands for any characters and ``^`` for one that is no
  ASCII letter or digit, or for either end.

Every rule becomes a regular expression, but an address is tried against few
of them. A rule is listed under one word that every fitting address holds:
the one that is rarest among all addresses. The words of an address fetch the
rules listed under them, and only those are run.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
WORD = re.compile("[A-Za-z0-9]+")

#: A word of a rule that addresses hold as a whole word: no letter, digit or ``*`` beside it.
WHOLE_WORD = re.compile("(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")

ASCII_LOWER = {code: code + 32 for code in range(65, 91)}

#: Words in the addresses of sites that hold advertising, gambling, adult or medical spam.
UNWANTED_WORDS = ["ads", "adserver", "adult", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]


class Rule(NamedTuple):
    text: str
    verdict: str  # allow or block
    site: bool = True

    def words(self) -> list[str]:
        """The whole words of every address that the rule fits, in lower case."""
        return WHOLE_WORD.findall((f"^{self.text}" if self.site else self.text).translate(ASCII_LOWER))

    def expression(self) -> re.Pattern:
        """Matches, from its beginning, each ``host/path`` that the rule fits."""
        if self.site:
            host, slash, path = self.text.partition("/")
            return re.compile(r"(?:[^/]*\.)?" + re.escape(host.translate(ASCII_LOWER) + slash + path))
        parts = {"*": ".*", "^": "(?:^|[^A-Za-z0-9]|$)"}
        return re.compile(".*?" + "".join(parts.get(c) or re.escape(c) for c in self.text), re.DOTALL | re.IGNORECASE | re.ASCII)


UNWANTED = [Rule(f"^{word}^", "block", site=False) for word in UNWANTED_WORDS]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Both are empty for a null address and for one without ``://``."""
    found = ADDRESS.match(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


class RuleIndex:
    """Rules by their rarest word; those without a whole word are tried on every address."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.listed: dict[str | None, list[tuple[tuple, Rule, re.Pattern]]] = {None: []}
        for place, rule in enumerate(rules):
            rarest = min(rule.words(), key=lambda word: (counts.get(word, 0), word), default=None)
            rank = (rule.site, len(rule.text), -place)
            self.listed.setdefault(rarest, []).append((rank, rule, rule.expression()))

    def candidates(self, address: str) -> Iterator[tuple[tuple, Rule, re.Pattern]]:
        yield from self.listed[None]
        for word in {word.translate(ASCII_LOWER) for word in WORD.findall(address)}:
            yield from self.listed.get(word, ())

    def deciding(self, address: str) -> Rule | None:
        """Of the rules that fit: site rules before patterns, then the longest, then the first given."""
        fitting = [(rank, rule) for rank, rule, expression in self.candidates(address) if expression.match(address)]
        return max(fitting)[1] if fitting else None


def count_words(urls: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """In how many rows of the only column of ``urls`` each of ``words`` stands."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(wanted.intersection(x.translate(ASCII_LOWER) for x in WORD.findall("".join(host_and_path(url)))))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return dict(urls.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect())


def judge_urls(pages: DataFrame, sites: Sequence[Rule], patterns: Sequence[Rule] = UNWANTED, key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, pattern)`` of every row.

    ``verdict`` is that of the deciding rule, whose text is in ``rule`` for a
    site rule and in ``pattern`` for a pattern; an address that no rule fits is
    allowed. So are null addresses and those without ``://``, whose host and
    path are empty. Repeated rows are judged each; other columns are ignored.
    The rules are an argument and travel with the tasks, about 1 kB each.
    Addresses are read twice and never shuffled.
    """
    rules = [*sites, *patterns]
    counts = count_words(pages.select(url), {word for rule in rules for word in rule.words()})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, counts)
        for batch in batches:
            places = [host_and_path(x) for x in batch.column(1).to_pylist()]
            found = [index.deciding(host + path) for host, path in places]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([host for host, _ in places], pa.string()), pa.array([path for _, path in places], pa.string()),
                pa.array([rule.text if rule and rule.site else None for rule in found], pa.string()),
                pa.array([rule.verdict if rule else "allow" for rule in found], pa.string()),
                pa.array([rule.text if rule and not rule.site else None for rule in found], pa.string())],
                names=["key", "host", "path", "rule", "verdict", "pattern"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(F.col(key), F.col(url)).mapInArrow(
        judge, f"key {kind}, host string, path string, rule string, verdict string, pattern string").withColumnRenamed("key", key)
