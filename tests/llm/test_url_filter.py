"""URL rules and the blocklist give exact verdicts regardless of the Bloom filter's false positive rate."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genosieve.errors import InputError
from genosieve.llm import bloom, plans, statements, url_filter
from genosieve.llm.bloom import BlockedBloomFilter
from genosieve.llm.url_filter import classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    has_python_operator,
    run_duckdb_query,
    with_conflicting_columns,
)

# All URLs and the credentials in them are synthetic.
EXPECTED = {
    "https://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/x/y/z": (
        "example.com",
        "/en/x/y/z",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "http://example.net:8080/es/": ("example.net:8080", "/es/", None, "allow"),
    "://net/fr/?u=http://example.com/": ("net", "/fr/", "net/fr/", "block"),
    "http://ÉX.net/es/"
    + "a/" * 50_000: ("Éx.net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls) -> DataFrame:
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_rules_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(request, monkeypatch) -> None:
    if request.param == "shuffled":
        monkeypatch.setattr(url_filter, "BROADCAST_BYTES", -1)


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_urls(spark, any_size):
    passthrough_columns = (
        "key",
        "domain",
        "_found",
        "_ruling",
        "_listed",
        "_key",
        "_passes",
        "_own",
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [*EXPECTED] * 2), "host", "verdict", *passthrough_columns
    )
    rows = classify_urls(
        pages_df,
        make_rules_df(spark, plans.URL_RULES * 2),
        make_urls_df(spark, ["x://www./", "", None]),
    ).collect()
    assert len(rows) == 2 * len(EXPECTED)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED
    assert {row[name] for row in rows for name in passthrough_columns} == {"mine"}


def test_handles_path_prefixes_null_rule_fields_and_ties(spark, any_size):
    block_rules = [
        ("a.org", "/ad", "block"),
        ("b.org", None, "block"),
        (None, "/", "block"),
    ]
    tied_rules = [("c.org", "/", "allow"), ("C.org", "/", "block")]
    pages_df = make_urls_df(
        spark, ["x://a.org/adverts", "x://a.org/a", "x://b.org", "x://c.org/", "x:///"]
    )
    blocked_rows = (
        classify_urls(pages_df, make_rules_df(spark, block_rules + tied_rules))
        .filter("verdict = 'block'")
        .collect()
    )
    assert {row.url for row in blocked_rows} == {
        "x://a.org/adverts",
        "x://b.org",
        "x://c.org/",
    }


def test_blocklist_matches_normalized_urls_and_rules_take_precedence(spark, any_size):
    equivalent_urls = [
        "http://example.org/a?x=1&y=2",
        "https://me:pw@WWW.Example.org.:443//a/?y=2&utm_source=feed&x=1#top",
    ]
    allowed_urls = [
        "http://example.org/a?x=1",
        "http://example.org/a/b?x=1&y=2",
        "http://example.com/b",
        None,
    ]
    blocklist_df = make_urls_df(
        spark, [equivalent_urls[0], "http://example.com/b", None]
    )
    classified_df = classify_urls(
        make_urls_df(spark, equivalent_urls + allowed_urls),
        make_rules_df(spark, plans.URL_RULES),
        blocklist_df,
    )
    assert {
        (row.url, row.rule)
        for row in classified_df.filter("verdict = 'block'").collect()
    } == {(url, None) for url in equivalent_urls}


def test_saturated_shuffled_bloom_filter_does_not_change_verdicts(spark, monkeypatch):
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", 0)
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 0)
    pages_df = spark.range(6000).selectExpr(
        "id", "concat('http://example.org/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df,
        make_rules_df(spark, []),
        pages_df.filter("id % 3 = 0"),
        keys_per_block=400,
    )
    assert {
        row.id for row in classified_df.filter("verdict = 'block'").collect()
    } == set(range(0, 6000, 3))


def test_handles_host_with_many_rules(spark):
    rules = [("a.org", f"/{i}/", ("allow", "block")[i % 2]) for i in range(500)]
    pages_df = spark.range(1000).selectExpr(
        "id", "concat('http://m.a.org/', id, '/x') AS url"
    )
    blocked_df = classify_urls(pages_df, make_rules_df(spark, rules)).filter(
        "verdict = 'block'"
    )
    assert {row.id for row in blocked_df.collect()} == set(range(1, 500, 2))


@pytest.mark.parametrize(
    "broadcast_bytes, most_moved", [(url_filter.BROADCAST_BYTES, 0), (2000, 250)]
)
def test_large_blocklist_shuffles_only_candidate_matches(
    spark, configure, monkeypatch, broadcast_bytes, most_moved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    url_expr = (
        "concat('http://example.', if(id % 2 = 0, 'org', 'com'), '/en/', id) AS url"
    )
    pages_df = spark.range(0, 10_000, numPartitions=1).selectExpr("id", url_expr)
    rows = classify_urls(
        pages_df, make_rules_df(spark, plans.URL_RULES), pages_df.filter("id % 50 = 0")
    ).collect()
    assert {row.id for row in rows if row.verdict == "block"} == {
        *range(1, 10_000, 2),
        *range(0, 10_000, 50),
    }
    # Rows that bypass the shuffle come last, in scan order.
    unshuffled_ids = [row.id for row in rows[most_moved:]]
    assert unshuffled_ids == sorted(unshuffled_ids)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(220_000).selectExpr("id", "string(id) AS key")
    candidates_df, rejected_df = BlockedBloomFilter.of(
        keys_df.filter("id < 20000"), 20_000
    ).split(keys_df, col("key"))
    assert candidates_df.count() + rejected_df.count() == 220_000
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0 < candidates_df.filter("id >= 20000").count() < 400


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark, any_size):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_rules_df(spark, plans.URL_RULES)
        ).count()
        == 0
    )
    assert (
        classify_urls(make_urls_df(spark, ["x://a.org/"]), make_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(InputError):
        classify_urls(
            make_urls_df(spark, []), make_rules_df(spark, [("org", "/", "maybe")])
        )


def test_plan_matches_sql_and_has_no_python_operators(spark, supplied_dir):
    verdicts_df = plans.url_verdicts(spark, supplied_dir)
    assert_same_rows(
        verdicts_df.toArrow(), run_duckdb_query(statements.URL_VERDICTS, supplied_dir)
    )
    assert not has_python_operator(verdicts_df)
