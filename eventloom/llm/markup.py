"""Main text of web pages by wrappers: one union-free expression for all pages of a host.

A wrapper is a chain of factors ``[optional, repeated, members]``.  ``members`` maps the name of an element, or ``#``
for a text, to the chain inside it; a factor with several members is a repeated group in which each may be missing.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventloom.llm.storage import stored

# A text belongs to the template if at least this share of the different pages that have its place have it there.
# Fewer pages than LEAST_PAGES show nothing: two may be versions of one article.
TEMPLATE_SHARE = 0.9
LEAST_PAGES = 3
# Elements nested deeper count as part of the one at this depth; their text stays.
DEPTH = 50
# A task hands on its wrappers after this many characters of pages.
FLUSH_CHARS = 1 << 26

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
                   r"|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?"
                   r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*+>?", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
# Elements, and classes, ids and roles, that mark what is not the article.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that say where or how such a part stands, as in ``sidebar-left`` or ``comment-list``.
PLAIN_WORDS = {"area", "article", "bar", "block", "bottom", "box", "container", "content", "inner", "item", "items",
               "left", "links", "list", "main", "outer", "page", "panel", "post", "right", "section", "site", "top",
               "wrap", "wrapper"}
MARKED = ("article", "main")
# Neighbours of these names may have different parts to play; all others repeat by nature, as paragraphs do.
LAYOUT = {"div", "section"}


def is_aside(attributes: str) -> bool:
    """Whether a class, id or role as a whole names a menu, advert or the like: ``site-footer``, but not ``share-price``."""
    for match in NAMED.finditer(attributes):
        for name in "".join(filter(None, match.groups())).lower().split():
            words = set(WORDS.findall(name))
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
                return True
    return False


def page_tree(html: str) -> list:
    """Blocks of a page without menus, adverts and the like: texts, and ``[name, blocks]`` for elements.

    Inline tags are part of the text around them.  Elements left open end with their parent, and a new paragraph or
    list item ends the last.  Time and memory grow with the length of the page, however its tags are nested.
    """
    root: list = []
    open_ = [("", False, root)]
    where: dict[str, list[int]] = {}
    words, at, asides, marked = [], 0, 0, 0

    def close(down_to: int):
        nonlocal asides, marked
        while len(open_) > down_to:
            name, aside, _ = open_.pop()
            where[name].pop()
            asides -= aside
            marked -= name in MARKED

    def flush():
        text = " ".join("".join(words).split())
        words.clear()
        if text and not asides:
            open_[-1][2].append(text)

    for tag in TOKEN.finditer(html):
        words.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        flush()
        if name in VOID or name in ("html", "body", "tbody"):
            continue
        if tag[2]:
            if where.get(name):
                close(where[name][-1])
            continue
        last = open_[-1][0]
        if last == "p" or name == last and name in ("li", "dt", "dd", "tr", "td", "th"):
            close(len(open_) - 1)
        aside = name in ASIDE or name == "header" and not marked or name not in MARKED and is_aside(tag[4])
        blocks = open_[-1][2]
        if not asides and not aside and len(open_) <= DEPTH:
            blocks.append([name, []])
            blocks = blocks[-1][1]
        where.setdefault(name, []).append(len(open_))
        open_.append((name, aside, blocks))
        asides += aside
        marked += name in MARKED
    words.append(unescape(html[at:]))
    flush()
    return root


def page_wrapper(blocks: list) -> list:
    """Wrapper of a single page."""
    chain: list = []
    for block in blocks:
        name, inside = ("#", []) if isinstance(block, str) else (block[0], page_wrapper(block[1]))
        if chain and name not in LAYOUT and name in chain[-1][2]:
            chain[-1][1] = 1
            chain[-1][2][name] = align(chain[-1][2][name], inside)
        else:
            chain.append([0, 0, {name: inside}])
    return chain


def _joined(factors: list, repeated: int) -> list:
    """One factor for several."""
    members: dict[str, list] = {}
    for _, _, more in factors:
        for name, inside in more.items():
            members[name] = align(members[name], inside) if name in members else inside
    return [int(all(f[0] for f in factors)), repeated, members]


def _folded(chain: list) -> list:
    """The chain with a repeated group wherever something optional or repeated occurs again."""
    while True:
        ends: dict[str, list[int]] = {}
        for k, (_, _, members) in enumerate(chain):
            for name in members:
                ends.setdefault(name, [k, k])[1] = k
        loose = {name for optional, repeated, members in chain if optional or repeated for name in members}
        spans = sorted(ends[name] for name in loose if ends[name][0] < ends[name][1])
        if not spans:
            return chain
        out, at = [], 0
        while spans:
            start, end = spans.pop(0)
            while spans and spans[0][0] <= end:
                end = max(end, spans.pop(0)[1])
            out += [*chain[at:start], _joined(chain[start:end + 1], 1)]
            at = end + 1
        chain = out + chain[at:]


def align(a: list, b: list) -> list:
    """Wrapper that fits what either of two wrappers fits.

    Both are read from the left.  Where they differ, the shorter way to a common name is skipped: what was skipped
    is optional, or belongs to a repeated group if its name occurs again.
    """
    if a == b:
        return a

    def positions(chain):
        found: dict[str, list[int]] = {}
        for k, factor in enumerate(chain):
            for name in factor[2]:
                found.setdefault(name, []).append(k)
        return found

    def following(found, names, at):
        later = [ks[k] for ks in (found.get(n, ()) for n in names) if (k := bisect_left(ks, at)) < len(ks)]
        return min(later) if later else None

    in_a, in_b = positions(a), positions(b)
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        next_a, next_b = following(in_a, b[j][2], i), following(in_b, a[i][2], j)
        if next_a == i:
            both, end = [a[i], b[j]], j + 1
            while a[i][1] and end < len(b) and b[end][2].keys() <= a[i][2].keys():
                both.append(b[end])
                end += 1
            out.append([a[i][0] | b[j][0], *_joined(both, a[i][1] | b[j][1])[1:]])
            i, j = i + 1, end
        elif next_b is None or next_a is not None and next_a - i <= next_b - j:
            skip = i + 1 if next_a is None else next_a
            out += [[1, *f[1:]] for f in a[i:skip]]
            i = skip
        else:
            out += [[1, *f[1:]] for f in b[j:next_b]]
            j = next_b
    return _folded(out + [[1, *f[1:]] for f in a[i:] + b[j:]])


class Places:
    """A wrapper's members by name, numbered, to find the places of a page's texts."""

    def __init__(self, chain: list, count: list[int] | None = None):
        self.found: dict[str, tuple[list[int], list]] = {}
        count = count if count is not None else [0]
        for k, (_, repeated, members) in enumerate(chain):
            for name, inside in members.items():
                count[0] += 1
                number = count[0]
                at, what = self.found.setdefault(name, ([], []))
                at.append(k)
                what.append((repeated, number, Places(inside, count)))

    def texts(self, blocks: list, marks: tuple = (None, None)):
        """``(place, (article, main), text)`` of each text; place 0 is one that the wrapper lacks."""
        now = -1
        for block in blocks:
            name = "#" if isinstance(block, str) else block[0]
            at, what = self.found.get(name, ((), ()))
            k = bisect_left(at, now)
            if k < len(at) and at[k] == now and not what[k][0]:
                k += 1
            number, inside = 0, NOWHERE
            if k < len(at):
                now, (_, number, inside) = at[k], what[k]
            if name == "#":
                yield number, marks, block
            else:
                yield from inside.texts(block[1], tuple(
                    number if mark is None and name == kind else mark for mark, kind in zip(marks, MARKED)))


NOWHERE = Places([])


def read_page(html: str, places: Places) -> tuple[str | None, list[dict]]:
    """Text at the wrapper's article, blocks one a line; or None and all texts with their places.

    The article is the ``article`` of the wrapper, else the ``main``, that holds most of the page's text.  Elements that
    the wrapper repeats are one.
    """
    texts = list(places.texts(page_tree(html)))
    for kind in range(len(MARKED)):
        sizes: Counter = Counter()
        for _, marks, text in texts:
            if marks[kind] is not None:
                sizes[marks[kind]] += len(text)
        if sizes:
            article = max(sizes, key=sizes.get)
            return "\n".join(text for _, marks, text in texts if marks[kind] == article), []
    return None, [{"place": place, "text": text} for place, _, text in texts]


def host_wrappers(pages: DataFrame) -> DataFrame:
    """Wrapper of each host from all its pages: ``host, wrapper``; ``pages`` has ``host, html``.

    Tasks align their own pages first.  A host's partial wrappers are then aligned in 64 parts, and those with one another.
    """
    def infer(batches):
        found, read = {}, 0

        def rows():
            return pa.RecordBatch.from_pydict({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})

        for batch in batches:
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                wrapper = page_wrapper(page_tree(html))
                found[host] = align(found[host], wrapper) if host in found else wrapper
                read += len(html)
                if read > FLUSH_CHARS:
                    yield rows()
                    found, read = {}, 0
        if found:
            yield rows()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in sorted(frame["wrapper"]):
            wrapper = json.loads(text) if wrapper is None else align(wrapper, json.loads(text))
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})

    kind = "host string, wrapper string"
    wrappers = stored(pages.select("host", "html").filter("html is not null").mapInArrow(infer, kind))
    for parts in (64, 1):
        wrappers = stored(wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(parts))).applyInPandas(merge, kind))
    return wrappers


def templates(blocks: DataFrame) -> DataFrame:
    """Texts of each host's template: ``host, template``, the latter an array of hashes of place and text.

    ``blocks`` has ``host, page, place, text``, where ``page`` is equal for pages of equal text.
    """
    seen = blocks.filter("place > 0").select("host", "page", "place", F.xxhash64("place", "text").alias("key"))
    shared = seen.distinct().groupBy("host", "place", "key").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES)
    pages = seen.select("host", "place", "page").distinct().groupBy("host", "place").agg(F.count("*").alias("pages"))
    return shared.join(pages, ["host", "place"]).filter(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).groupBy(
        "host").agg(F.collect_set("key").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``; empty for a null or empty page.

    Each page is read by its host's wrapper.  Where that has an article with text of the page, all of it is given.
    Other pages give the text slots: what all such pages of the host, or nearly all, have in the same place is template.
    Pages without a host count as one host's.  Repeated rows and ids each give a row.
    """
    hosts = pages.select("page_id", "url", F.coalesce(
        F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")).alias("host"), "html")

    def digest(blocks):
        return int.from_bytes(blake2b(repr(blocks).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)

    def read(batches):
        known, size = {}, 0
        for batch in batches:
            found = []
            for html, wrapper in zip(*(c.to_pylist() for c in batch.columns[3:])):
                if not html:
                    found.append(("", []))
                    continue
                if wrapper not in known:
                    if size > 1 << 22:
                        known, size = {}, 0
                    known[wrapper] = Places(json.loads(wrapper))
                    size += len(wrapper)
                found.append(read_page(html, known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([t for t, _ in found], pa.string()), pa.array([b for _, b in found], BLOCKS),
                 pa.array([digest(b) for _, b in found], pa.int64())],
                names=["page_id", "url", "host", "article", "blocks", "page"])

    kind = "array<struct<place:long,text:string>>"
    rows = stored(hosts.join(host_wrappers(hosts), "host", "left").select("page_id", "url", "host", "html", "wrapper").mapInArrow(
        read, hosts.select("page_id", "url", "host", F.lit(None).cast("string").alias("article"),
                           F.lit(None).cast(kind).alias("blocks"), F.lit(None).cast("long").alias("page")).schema))
    unmarked = rows.filter("article is null").select("host", "page", F.inline("blocks"))
    slots = F.filter("blocks", lambda b: ~F.coalesce(
        F.array_contains("template", F.xxhash64(b["place"], b["text"])), F.lit(False)))
    text = F.coalesce("article", F.array_join(F.transform(slots, lambda b: b["text"]), "\n"))
    return rows.join(stored(templates(unmarked)), "host", "left").select("page_id", "url", text.alias("text"))


BLOCKS = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string())]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
