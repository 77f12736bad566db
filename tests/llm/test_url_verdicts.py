"""URL verdicts against a plain version. All addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from parcelcast.llm.url_filter import POLICY, Rule, judge_urls


def plain_verdicts(urls: list, links: list[tuple[str, str]], rules: list[Rule]) -> list[tuple]:
    """Host, path, rule and verdict of each address, with aliases found by following links until nothing changes."""
    def own(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best and best.verdict

    group = {u: {u} for u in [*urls, *(u for link in links for u in link)] if u}
    for a, b in links:
        joined = group[a] | group[b]
        for u in joined:
            group[u] = joined
    results = []
    for url in urls:
        host, path, rule, verdict = own(url)
        if not verdict:
            aliases = {own(u)[3] for u in group.get(url, ())}
            verdict = "block" if "block" in aliases and "allow" not in aliases else "allow"
        results.append((host, path, rule, verdict))
    return results


def test_verdicts_match_a_plain_version(spark):
    chance = random.Random(6)
    hosts = ["a.net", "www.example.net", "example.net", "Example.com", "b.example.com", "c.org", "myexample.com", "d.io", "e.io"]
    paths = ["", "/", "/de/1", "/en/2", "/fr/3", "/de", "/x?de/", "/en/#t"]
    urls = [f"http://{chance.choice(hosts)}{chance.choice(paths)}" for _ in range(120)] + [None, "", "no address/net/", "://a.net/"]
    links = [(chance.choice(urls[:120]), chance.choice(urls[:120])) for _ in range(12)]
    # One way of writing each address, since the links name pages in more than one.
    same = {u: u for u in urls[:120] if not u.endswith(("/", "#t"))}
    links = [(a, b) for a, b in links if a in same and b in same]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").repartition(3)
    found = judge_urls(pages, spark.createDataFrame(links, "source string, target string"), POLICY).collect()
    got = {r["document"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    variants = {u for u in urls[:120] if u not in same}
    expected = plain_verdicts(urls, links, POLICY)
    assert len(got) == len(urls)
    assert all(got[k] == expected[k] for k, url in enumerate(urls) if url not in variants)


def test_blocks_need_a_link_to_spread(spark):
    urls = ["http://m.com/", "http://www.com/", "http://s.io/de", "http://s.io/de/", "https://t.io/1", "http://m.t.io/1"]
    rules = [Rule("block", "m.com", "/"), Rule("block", "s.io", "/de/"), Rule("block", "u.io", "/")]
    links = spark.createDataFrame([("http://t.io/1", "http://u.io/")], "source string, target string")
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), links, rules).collect()
    assert {r["document"]["page_id"]: r["verdict"] for r in found} == dict(enumerate(["block", "allow", "allow", "block", "block", "block"]))
