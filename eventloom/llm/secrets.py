"""Secret scanning with one combined deterministic automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op, _parser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an ASCII expression, and the least length of a match or of one of its groups.

    ``rest`` is what else belongs to a match, as an expression that may match nothing.
    Only ``pattern`` is looked for, so ``rest`` can use all of Python's syntax.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    rest: str = ""


# What follows the first line of a key: all up to its last line or, where that is missing,
# header fields and lines of base64.  Line breaks may be escaped, quoted or lost.
BREAK = r"""(?:[\s"'>|#*,;]|\\[nrt])*+"""
KEY_BODY = (r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
            rf"|(?:{BREAK}[A-Za-z0-9-]+:\x20[^\r\n\\]*+)*{BREAK}[A-Za-z0-9+/]{{20,}}+=*+(?:{BREAK}[A-Za-z0-9+/]{{20,}}+=*+)*+"
            rf"(?:{BREAK}[A-Za-z0-9+/]++(?:=++|(?=\s*(?:[\r\n\\\"']|\Z))))?"
            rf"|{BREAK}[A-Za-z0-9+/]++=*+\s*\Z)?")

ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              least=8, group=2)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=16)
HEX = Rule("hex", r"[0-9a-f]{32,}")
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)


class _Nfa:
    """Thompson automaton of several expressions; ``moves`` per state are (bytes, target), ``free`` are silent."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def sequence(self, items, at: int, fold: bool) -> int:
        for kind, value in items:
            at = self.item(kind, value, at, fold)
        return at

    def item(self, kind, value, at: int, fold: bool) -> int:
        if kind is op.SUBPATTERN:
            _, added, _, inner = value
            return self.sequence(inner, at, fold or bool(added & re.IGNORECASE))
        if kind is op.BRANCH:
            end = self.state()
            for branch in value[1]:
                self.free[self.sequence(branch, at, fold)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            least, most, inner = value
            for _ in range(least):
                at = self.sequence(inner, at, fold)
            if most is op.MAXREPEAT:
                loop = self.state()
                self.free[at].append(loop)
                self.free[self.sequence(inner, loop, fold)].append(loop)
                return loop
            end = self.state()
            for _ in range(most - least):
                self.free[at].append(end)
                at = self.sequence(inner, at, fold)
            self.free[at].append(end)
            return end
        end = self.state()
        self.moves[at].append((_bytes(kind, value, fold), end))
        return end

    def closure(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self.free[open_.pop()]:
                if s not in found:
                    found.add(s)
                    open_.append(s)
        return frozenset(found)


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN and value[0][0] is not op.NEGATE:
        found = set()
        for k, v in value:
            if k not in (op.LITERAL, op.RANGE):
                raise ValueError(f"unsupported in a rule: {k}")
            found |= {v} if k is op.LITERAL else set(range(v[0], v[1] + 1))
    else:
        raise ValueError(f"unsupported in a rule: {kind}")
    if max(found) > 127:
        raise ValueError("rules are ASCII")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def _determinise(patterns: list) -> tuple[list[int], list[list[int]], list[int]]:
    """Subset construction over classes of bytes that no rule tells apart.

    Returns each byte's class, a transition row per state and, per state, the bit
    set of the expressions that match up to there.  A match may begin at any byte.
    """
    nfa = _Nfa()
    start, accepts = nfa.state(), {}
    for i, parsed in enumerate(patterns):
        begin = nfa.state()
        nfa.free[start].append(begin)
        accepts[nfa.sequence(parsed, begin, False)] = 1 << i
    sets = {symbols for moves in nfa.moves for symbols, _ in moves}
    names: dict[tuple, int] = {}
    classes = [names.setdefault(tuple(b in symbols for symbols in sets), len(names)) for b in range(256)]
    samples = [classes.index(c) for c in range(len(names))]
    first = nfa.closure([start])
    states, rows, marks, todo = {first: 0}, [], [], [first]
    for current in todo:
        moves = [m for s in current for m in nfa.moves[s]]
        row = []
        for b in samples:
            after = nfa.closure([start, *(target for symbols, target in moves if b in symbols)])
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        rows.append(row)
        marks.append(sum({accepts[s] for s in current if s in accepts}))
    return classes, rows, marks


def _minimise(rows: list[list[int]], marks: list[int]) -> tuple[list[list[int]], list[int]]:
    """Merge states that no text can tell apart, by refining blocks of equal marks."""
    block = marks
    count = 0
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *[block[t] for t in row]), len(names)) for s, row in enumerate(rows)]
        if len(names) == count:
            break
        count = len(names)
    firsts = {b: s for s, b in reversed(list(enumerate(block)))}
    return [[block[t] for t in rows[firsts[b]]] for b in range(count)], [marks[firsts[b]] for b in range(count)]


class Scanner:
    """All rules in one automaton; ``find`` reads a text's bytes once.

    A state is its row's offset in a flat transition array.  Accepting states come
    last, so one comparison per byte tells whether any rule matches up to there.
    When it does, the rule's own expression gives the match's extent, beginning no
    earlier than the rule's last match ended.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        parsed = [_parser.parse(r.pattern) for r in rules]
        classes, rows, marks = _determinise(parsed)
        rows, marks = _minimise(rows, marks)
        order = sorted(range(len(rows)), key=lambda s: (marks[s] > 0, s != 0))
        place = {s: i * 256 for i, s in enumerate(order)}
        self.table = [place[rows[s][c]] for s in order for c in classes]
        self.marks = [marks[s] for s in order]
        self.start = place[0]
        self.accepting = 256 * sum(m == 0 for m in marks)
        self.exact = [re.compile((r.pattern + r.rest).encode()) for r in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Spans (start, end, rule) in bytes, leftmost and non-overlapping for each rule, in order."""
        table, accepting, state = self.table, self.accepting, self.start
        hits = []
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= accepting:
                hits.append((at, state >> 8))
        found, ends = [], [0] * len(self.rules)
        for at, row in hits:
            mark = self.marks[row]
            for k, rule in enumerate(self.rules):
                if mark >> k & 1 and at >= ends[k]:
                    match = self.exact[k].search(data, ends[k])
                    if match is None:
                        ends[k] = len(data)
                    else:
                        ends[k] = match.end()
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found.append((match.start(), match.end(), k))
        return sorted(found, key=lambda s: (s[0], s[2]))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every text: ``doc_id, text, spans``.

    ``spans`` is an array of (kind, start, end), in code points with the end
    exclusive, ordered by start and then by the rules' order; it is empty for a
    null or clean text.  Other columns of ``docs`` are kept.
    """
    names = [r.kind for r in rules]
    rest = [c for c in docs.columns if c not in ("text", "spans")]
    kind = "array<struct<kind:string,start:long,end:long>>"
    rows = docs.select("text", *rest)
    shared = docs.sparkSession.sparkContext.broadcast(_scanner(rules))

    def run(batches):
        scanner = shared.value
        for batch in batches:
            found = []
            for text in batch.column(0):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                at = points = 0
                spans = []
                for start, end, rule in scanner.find(data):
                    points, at = points + len(data[at:start].decode()), start
                    spans.append({"kind": names[rule], "start": points, "end": points + len(data[start:end].decode())})
                found.append(spans)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPANS)],
                                             names=["text", *rest, "spans"])

    return rows.mapInArrow(run, rows.withColumn("spans", F.lit(None).cast(kind)).schema)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_scanner = lru_cache(4)(Scanner)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by its kind in angle brackets; clean and null texts stay as they are.

    Overlapping secrets are replaced together, under the first one's kind.
    """
    rest = [c for c in docs.columns if c != "text"]
    pieces = F.aggregate(
        "spans", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(
                acc["done"], F.substring("text", acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
                F.lit("<"), s["kind"], F.lit(">"))).otherwise(acc["done"]).alias("done"),
            F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["done"], F.substring("text", acc["at"].cast("int") + 1, F.length("text"))))
    masked = F.when(F.size("spans") > 0, pieces).otherwise(F.col("text"))
    found = scan(docs.select("text", F.struct(*rest).alias("doc")), rules)
    return found.select(*[masked.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return scan(docs.select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return secret_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
