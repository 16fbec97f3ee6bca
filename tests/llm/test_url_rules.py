import random
import re

from tidemark.llm.url_rules import RULES, judge_urls, rule_table


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(2)
    hosts = ["org", "Example.org", "a.example.org", "x.com", "com", "b.x.com", "notexample.org", "example.org.", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/fr/", "/fr/a#b", "/de/", "/é/ü", "?x", "/ES/"]
    urls = [rng.choice(["http://", "https://", "", "//"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(600)]
    urls += [None, "", "://", "http://org/://com/fr/"]
    more = [(h.lower(), p, v) for h in hosts[:6] for p, v in (("/e", "block"), ("/en/", "allow"), ("/en/12", "block"))]
    for rules in (list(RULES), list(RULES) + more):
        df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
        for row in judge_urls(df, rule_table(spark, rules)).collect():
            assert (row.host, row.path, row.rule, row.verdict) == expected(row.url, rules), row
    assert judge_urls(df.limit(0), rule_table(spark, RULES)).count() == 0
