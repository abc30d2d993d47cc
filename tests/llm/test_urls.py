"""Allow and block lists against a plain search through all rules."""

import random

from helpers import bag, duck

from eventloom.llm import urls
from eventloom.llm.urls import ALLOW, BLOCK, Rule


def plain_verdict(url, rules, otherwise):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (not r.host or host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == BLOCK), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else otherwise


def addresses():
    draw = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "A.Com", "", ".com", "a.com.", "a.com:80", "Émile.com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/english/y", "//", "/en//x", "/" + "d/" * 3000]
    tails = ["", "?q=/en/", "#/en/", "?a://b.com/"]
    made = [f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(tails)}" for _ in range(300)]
    return [*made, None, "", "a.com/en/", "://", "x\ny://a.com/e\nn"]


RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "a.com", "/en/"), Rule(ALLOW, "b.a.com", "/en/"), Rule(BLOCK, "com", "/engl"),
         Rule(BLOCK, "a.com"), Rule(ALLOW, "a.com"), Rule(BLOCK, "com", "/en/x"), Rule(BLOCK, "", "//"),
         Rule(BLOCK, "com", "/" + "d/" * 2999)]


def check(spark, rules, otherwise):
    rows = [(i, u, "old") for i, u in enumerate(addresses())]
    pages = spark.createDataFrame(rows + rows[:5], "page_id long, url string, Rule string")
    got = urls.judge(pages, rules, otherwise)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert bag(got.collect()) == bag([(i, u, *plain_verdict(u, rules, otherwise)) for i, u, _ in rows + rows[:5]])


def test_longest_rule_wins(spark):
    check(spark, RULES, ALLOW)


def test_long_lists_are_worked_off_in_parts(spark, monkeypatch):
    monkeypatch.setattr(urls, "RULES_PER_TRIE", 4)
    check(spark, RULES, BLOCK)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge(none, RULES).count() == 0
    one = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert urls.judge(one, []).first()["verdict"] == ALLOW


def test_page_report_matches_its_sql(spark, small_root):
    want = duck(small_root, ["pages"]).sql(urls.PAGE_VERDICTS_SQL).fetchall()
    assert bag(urls.page_verdicts(spark, small_root).collect()) == bag(want)
