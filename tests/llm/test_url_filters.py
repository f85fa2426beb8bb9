"""Judged urls against every rule tried on every url."""

import random
import re

import fleetlake.llm.url_filters as url_filters
from fleetlake.llm.url_filters import judged_urls


def expected(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
           if None not in (h, p, verdict) and h and ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fit)[2:] if fit else (None, "allow"))


def test_equals_every_rule_tried(spark, monkeypatch):
    rng = random.Random(9)
    part = lambda: rng.choice(["a", "b", "ab", "Com", "com", "net", "é"])
    host = lambda: ".".join(part() for _ in range(rng.randint(1, 4)))
    path = lambda: "".join("/" + part() for _ in range(rng.randint(0, 3))) + rng.choice(["", "/"])
    rules = [(host().lower(), path(), rng.choice(["allow", "block"])) for _ in range(120)]
    rules = list({r[:2]: r for r in rules}.values()) + [(None, "/", "block"), ("com", None, "block"), ("net", "x", "block"), ("", "/", "block")]
    urls = [f"http{rng.choice(['', 's'])}://{host()}{path()}{rng.choice(['', '?q=/a', '#://b/', '?'])}" for _ in range(800)]
    urls += [None, "", "a.com/b", "://", "x://", "http://com?/a/b#c", "http://com:80/a", "a://b://c/d", "http://.com/a", "http://com/" + "a/" * 5000]
    pages = spark.createDataFrame([(i, url, "h", 1) for i, url in enumerate(urls * 2)], "page_id long, url string, host string, rule int")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    want = [expected(url, rules) for url in urls * 2]
    for bits in (16, 1):  # a filter that lets much more through gives the same
        monkeypatch.setattr(url_filters, "BITS_A_KEY", bits)
        got = {r.carried.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, frame).collect()}
        assert [got[i] for i in range(len(want))] == want
    assert judged_urls(pages.where("false"), frame).count() == 0
    assert {r.verdict for r in judged_urls(pages, frame.where("false"), "block").collect()} == {"block"}


def test_filter_keeps_most_unlisted_keys_away(spark):
    keys = [f"site{i}.com/" for i in range(3000)]
    table = url_filters._filter(spark.createDataFrame([(k,) for k in keys], "rule string"), 3000 * 16 // 64)
    def passed(keys):
        block, bits = url_filters._bits(keys, len(table))
        return ((table[block.astype(int)] & bits) == bits).mean()
    assert passed(keys) == 1 and passed([f"other{i}.net/" for i in range(20_000)]) < 0.05
