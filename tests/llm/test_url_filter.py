import pytest

from rungwise.llm.bloom import BloomFilter
from rungwise.llm.url_filter import UrlRule, filter_urls
from tests.llm.building import collect_by_id


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "example.org", "/en/1"),
        UrlRule("allow", "net"),
        UrlRule("block", "net"),
    ]
    cases = {
        "http://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?to=http://a.net/": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://example.com/listed": ("example.com", "/listed", None, "block"),
        "x\n://É.NET/a\nb": ("É.net", "/a\nb", "net/", "block"),
        "example.com/listed": ("", "", None, "allow"),
        "file:///listed": ("", "/listed", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = pages(
        spark,
        [
            "http://example.org/listed",
            *["http://example.com/listed"] * 2,
            None,
            "nonsense",
        ],
    )
    result = filter_urls(pages(spark, cases), blocklist, rules)
    assert collect_by_id(result, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_blocklist_matches_on_canonical_url(spark):
    equivalent_urls = [
        "https://user@WWW.example.com.:443/a/b/?y=2&utm_source=feed&x=1#top",
        "ftp://example.com/../c/../a/.//%62/index.html?%78=1&y=2&",
    ]
    different_urls = [
        "http://example.com/a/B?x=1&y=2",
        "http://example.com/a%2fb?x=1&y=2",
        "http://example.com/a/b?x=1%",
    ]
    result = filter_urls(
        pages(spark, equivalent_urls + different_urls),
        pages(spark, ["http://example.com/a/b?x=1&y=2"]),
    )
    assert collect_by_id(result, "is_listed", "canonical_url") == [
        *[(True, "example.com/a/b?x=1&y=2")] * 2,
        (False, "example.com/a/B?x=1&y=2"),
        (False, "example.com/a%2Fb?x=1&y=2"),
        (False, "example.com/a/b?x=1%"),
    ]


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(spark):
    urls = spark.range(3000).selectExpr("id", "'http://example.com/' || id AS url")
    result = filter_urls(urls, urls.filter("id % 3 = 0"), max_blocks=1)
    assert collect_by_id(result, "is_listed") == [i % 3 == 0 for i in range(3000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed = BloomFilter.of(spark.range(20_000), "id").probe(
        spark.range(220_000), "id", "passes"
    )
    true_positives, false_positives = probed.selectExpr(
        "count_if(passes AND id < 20000)", "count_if(passes AND id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 400


def test_url_rule_rejects_invalid_action():
    with pytest.raises(ValueError):
        UrlRule("deny", "org")
