"""URL rules against every rule tried on every address."""

import random

from quarry.llm.url_rules import UNWANTED, Rule, RuleIndex, host_and_path, judge_urls

SITES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"),
         Rule("example.com/d", "allow"), Rule("Example.org/Ä*x/", "block")]
PATTERNS = [*UNWANTED, Rule("/tag/*/feed^", "block", site=False), Rule("*", "allow", site=False), Rule("cart", "block", site=False)]

URLS = [None, "", "no address", "http://", "https://a.net", "https://A.Net/", "https://net/x", "https://a.net?x=/", "https://notanet/",
        "http://www.example.net/en/1?q=1", "http://example.net/EN/1", "http://my-example.net/en/1", "https://example.com/de/1#top", "x://y.org/fr/://z",
        "https://free-bets.example.com/", "https://freebets.example.com/", "https://a.org/Casino/2", "https://a.com/tag/x/y/feed", "https://a.com/tag/feed",
        "https://a.org/\u212ansas/casino", "https://user@shop.com:80/carts", "https://a.org/fr\n/adult", "https://x.example.org/Ä*x/1", "https://a.org?casino"]


def decided_by_trying_all(rules, address):
    fitting = [rule for rule in rules if rule.expression().match(address)]
    return max(fitting, key=lambda rule: (rule.site, len(rule.text)), default=None)


def test_equals_all_rules_tried(spark):
    chosen = random.Random(2)
    parts = ["net", "example", "com", "org", ".", "/", "/", "en", "de", "fr", "-", "bets", "casino", "tag", "feed", "x", "cart", "?", "#", "://"]
    urls = URLS + ["https://" + "".join(chosen.choices(parts, k=12)) for _ in range(3000)]
    rows = spark.createDataFrame([(i, url, "clash", "clash") for i, url in enumerate(urls)], "page_id long, url string, rule string, word string")
    found = judge_urls(rows.union(rows.limit(1)), SITES, PATTERNS).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, path = host_and_path(urls[row.page_id])
        rule = decided_by_trying_all(SITES + PATTERNS, host + path)
        assert (row.host, row.path, row.verdict) == (host, path, rule.verdict)
        assert (row.rule or row.pattern) == rule.text


def test_sites_and_subdomains(spark):
    rows = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {URLS[row.page_id]: (row.rule, row.verdict) for row in judge_urls(rows, SITES[:4]).collect()}
    assert found["https://A.Net/"] == found["https://net/x"] == ("net/", "block")
    assert found["https://a.net"] == found["https://notanet/"] == found[None] == (None, "allow")
    assert found["http://www.example.net/en/1?q=1"] == ("example.net/en/", "allow")
    assert found["http://example.net/EN/1"] == found["http://my-example.net/en/1"] == ("net/", "block")
    assert found["https://free-bets.example.com/"] == found["https://a.org/Casino/2"] == (None, "block")
    assert found["https://freebets.example.com/"] == found["https://a.org?casino"] == (None, "allow")


def test_only_rules_of_shared_words_are_run():
    index = RuleIndex(SITES[:4] + UNWANTED, {"net": 9, "example": 9, "com": 5, "en": 1, "org": 1, "fr": 2, "de": 1})
    assert {rule.text for _, rule, _ in index.candidates("example.com/en/1")} == {"example.net/en/"}
    assert not list(index.candidates("example.com/1"))


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), SITES).count() == 0
