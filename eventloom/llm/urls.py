"""Allow and block lists for web addresses, looked up in a trie.

A rule names a host and a path.  It fits an address on that host or any of its
subdomains whose path starts with the rule's path.  The trie's edges are the host's
labels from the last to the first and then the path's segments, so one walk over an
address meets every rule that fits it, however many rules there are.
"""

from __future__ import annotations

from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from eventloom.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
# Rules that one trie may hold; about 1 KB each in a Python worker.
RULES_PER_TRIE = 250_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER = str.maketrans(CAPITALS, SMALL)
# A winning rule's precedence, text and verdict.
FOUND = "struct<length:int,host_length:int,blocks:boolean,rule:string,verdict:string>"
KINDS = pa.struct([("length", pa.int32()), ("host_length", pa.int32()), ("blocks", pa.bool_()), ("rule", pa.string()),
                   ("verdict", pa.string())])


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """The longest rule wins, of equally long ones the one with the longer host, then the blocking one."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


class Node:
    """A place in the trie: what follows it, and the rules that end in the segment that begins here."""

    __slots__ = ("labels", "segments", "rules", "sizes")

    def __init__(self):
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.rules: dict[str, Rule] = {}
        self.sizes: list[int] = []


class RuleTrie:
    def __init__(self, rules):
        self.root = Node()
        for rule in rules:
            self.add(rule)

    def add(self, rule: Rule) -> None:
        rule = rule._replace(host=rule.host.translate(LOWER))
        node = self.root
        for label in reversed(rule.host.split(".") if rule.host else []):
            node = node.labels.setdefault(label, Node())
        *whole, rest = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.rules[rest] = max(rule, node.rules.get(rest, rule), key=lambda r: r.precedence)
        if len(rest) not in node.sizes:
            node.sizes.append(len(rest))

    def match(self, host: str, path: str) -> Rule | None:
        """The winning rule for a lower-case host and a path, None if no rule fits."""
        segments = path.split("/")
        found = []
        node = self.root
        for label in [*reversed(host.split(".")), None]:
            found += self._along(node, segments)
            node = node.labels.get(label)
            if node is None:
                break
        return max(found, key=lambda r: r.precedence, default=None)

    @staticmethod
    def _along(node: Node | None, segments: list[str]):
        for segment in segments:
            for size in node.sizes:
                if size <= len(segment) and segment[:size] in node.rules:
                    yield node.rules[segment[:size]]
            node = node.segments.get(segment)
            if node is None:
                return


def split_url(url) -> tuple:
    """Host and path columns of an address; both are empty for null or an address without ``://``.

    The host reaches from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path follows it up to ``?``, ``#`` or the end.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _found(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with the column ``verdict``: the rule that wins for ``host`` and ``path``, or null."""
    shared = pages.sparkSession.sparkContext.broadcast(rules)

    def find(batches):
        trie = RuleTrie(shared.value)
        for batch in batches:
            won = map(trie.match, batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rows = [r and dict(zip(KINDS.names, (*r.precedence, r.host + r.path, r.verdict))) for r in won]
            yield batch.append_column("verdict", pa.array(rows, KINDS))

    return pages.mapInArrow(find, StructType([*pages.schema, StructField("verdict", DataType.fromDDL(FOUND))]))


def judge(pages: DataFrame, rules, otherwise: str = ALLOW, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (its host and path) and the ``verdict``.

    ``rules`` is an iterable of ``Rule``.  Where none fits, ``rule`` is null and the verdict is
    ``otherwise``.  Every row gives one row, repeated rows included; columns of ``pages`` that have
    one of the four new names are replaced.  An address may have any length: the walk ends where no
    rule goes on.

    Each worker builds the trie from a list of bounded length.  More rules than
    ``RULES_PER_TRIE`` are worked off in parts, with a table written after each, and the best
    rule over all parts counts.
    """
    new = ("host", "path", "rule", "verdict")
    host, path = split_url(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    judged = pages.select(*kept, host.alias("host"), path.alias("path"), F.lit(None).cast(FOUND).alias("rule"))
    rest = iter(rules)
    part = list(islice(rest, RULES_PER_TRIE))
    while part:
        judged = _found(judged, part).withColumn("rule", F.greatest("rule", "verdict")).drop("verdict")
        part = list(islice(rest, RULES_PER_TRIE))
        judged = stored(judged) if part else judged
    return (judged.withColumn("verdict", F.coalesce("rule.verdict", F.lit(otherwise)))
            .withColumn("rule", F.col("rule.rule")))


# Rules of the report on crawled pages.
PAGE_RULES = (Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
              Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"))

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages),
rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
best AS (
    SELECT page_id, host, path,
           max_by({'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path)) AS won
    FROM parts LEFT JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY ALL)
SELECT page_id, host, path, won.rule AS rule, coalesce(won.verdict, 'allow') AS verdict FROM best
"""


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the rules let through: every page with its host, path, rule and verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
