import random
import re

from quillgrid.llm.url_rules import SITE_RULES, WILDCARD_RULES, judge_urls


def expected(url, sites, wildcards):
    """Try every rule on every url."""
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest if found else "").groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in sites:
        own_host, _, own_path = rule.partition("/")
        if (host == own_host or host.endswith("." + own_host)) and path.startswith("/" + own_path):
            fits.append((len(rule), rule, verdict))
    if fits:
        return host, path, max(fits)[1], max(fits)[2], None
    blocked = []
    for rule in wildcards:
        pattern = "".join({"*": ".*", "^": r"(?:[\W_]|$)"}.get(c, re.escape(c)) for c in rule)
        if re.search(pattern, host + path, re.DOTALL):
            blocked.append(rule)
    return host, path, None, "block" if blocked else "allow", min(blocked, default=None)


def test_same_as_trying_every_rule(spark):
    rng = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "b.org", "b.org:80", "", "examplecom", ".com", "café.org"]
    paths = ["", "/", "/en", "/en/", "/EN/x", "/es/a", "/fr/", "/en/login", "/login", "/logins", "/a/ads/b", "/shads/", "/pic.jpg", "/pic.jpgs", "/porn-x", "/pornx/y", "/en//", "/a_b/rss", "/x\n/rss"]
    tails = ["", "?q=/en/", "#/es/", "?a=://b.com/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}{rng.choice(tails)}" for h in hosts for p in paths]
    urls += [None, "", "example.com/en/", "http:/x.net/es/", "mailto:a@b.c", "http://x.net/es/", "http://x.net/es/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    extra = [("b.org/a", "block"), ("b.org/lo", "allow"), ("org/", "allow")]
    for sites, wildcards in ((SITE_RULES, WILDCARD_RULES), (extra, ["*", "x*y^", "^ads^"])):
        found = judge_urls(pages, sites, wildcards).collect()
        assert len(found) == len(urls)
        for r in found:
            assert tuple(r)[1:] == expected(urls[r.page_id], sites, wildcards), urls[r.page_id]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages).count() == 0
    one = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(one, [], ["zzz^"]).collect()] == ["allow"]
