"""Verdicts on made-up web addresses."""

from urllib.parse import urlsplit

from berthlake.llm.urls import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_rules_hosts_and_paths(spark):
    urls = [f"http{s}://{h}{p}{q}" for s in ("", "s") for h in ("a.example.net", "EXAMPLE.com", "x.org", "net", "notexample.net", "b.De", "")
            for p in ("", "/", "/en/1", "/de/2.html", "/fr/", "/fr") for q in ("", "?a=/de/", "#http://x.net/")]
    odd = {None: ("", ""), "": ("", ""), "no scheme.net/": ("", ""), "ftp://a.net//x\ny?z": ("a.net", "//x\ny"), "a://b://c": ("b:", "//c"),
           "http://É.NET/" + "é/" * 3000: ("É.net", "/" + "é/" * 3000)}
    rows = urls + list(odd)
    pages = spark.createDataFrame([(i, u, "other", "x") for i, u in enumerate(rows)] * 2, "page_id long, url string, host string, node string")
    got = judge_urls(pages.repartition(3), RULES).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        url = rows[r.page_id]
        parts = urlsplit(url) if url not in odd else None
        host, path = odd[url] if url in odd else ("".join(parts.netloc).lower(), parts.path)
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0] + rule[1]), url
        assert r.verdict == rule[2] if rule else r.verdict in ("block", "allow")


def test_templates_spread_what_is_known(spark):
    # Casino pages were blocked, news pages allowed, and nothing is known about others; names of articles vary.
    rows = []
    for i in range(400):
        rows += [(f"https://mixed.io/casino/game{i}/play-{i}", "block" if i % 2 else None),
                 (f"https://mixed.io/poker/{i}", "block" if i % 3 == 0 else None),
                 (f"https://mixed.io/news/{'abcdefghij'[i % 10] * (i % 37 + 1)}-{i}", "allow" if i % 2 else None),
                 (f"https://mixed.io/shop/{i}", None), (f"https://other.io/casino/{i}", None)]
    pages = spark.createDataFrame([(i, u, k) for i, (u, k) in enumerate(rows)], "page_id long, url string, known string")
    got = {r.page_id: r for r in judge_urls(pages.repartition(4), RULES, label="known").collect()}
    assert len(got) == len(rows)
    for i, (url, _) in enumerate(rows):
        assert got[i].verdict == ("block" if "mixed.io/casino" in url or "mixed.io/poker" in url else "allow"), url
    assert {got[i].template for i in range(4, len(rows), 5)} == {"other.io/casino/#"}
    assert {got[i].template for i in range(2, len(rows), 5)} == {"mixed.io/news/*"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
