"""Tests for URL rules against hand-computed results and for the model on held-out sites. All URLs are synthetic."""

import math
import random

import pytest

from feedmill.llm import url_filter
from feedmill.llm.url_filter import ALLOW, BLOCK, Rule
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import create_documents_df

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
RULES_SCHEMA = "verdict string, host string, path string"
RULES = [
    Rule(ALLOW, "test"),
    Rule(BLOCK, "shop.test", "/en/"),
    Rule(ALLOW, "www.shop.test", "/en/"),
    Rule(ALLOW, "twice.test"),
    Rule(BLOCK, "twice.test"),
]


def site(number: int) -> tuple[str, bool]:
    """Generate a labelled URL on a random host. Only "casino" in the host or "warez" in the path makes it unwanted."""
    rng = random.Random(number)
    host_prefix = "".join(rng.choices("bdfglmnrt", k=7))
    host_word, path_word = rng.choice(
        [("casino", "news"), ("news", "warez"), ("warez", "news"), ("news", "casino")]
    )
    return (
        f"https://{host_prefix}-{host_word}.example/{path_word}/{number}",
        host_word == "casino" or path_word == "warez",
    )


@pytest.fixture(scope="module")
def model(spark) -> url_filter.UrlModel:
    edge_cases = [site(0), (None, False), ("https://unlabelled.example/", None)]
    return url_filter.fit(
        create_documents_df(
            spark, [*map(site, range(120)), *edge_cases], LABELLED_URLS_SCHEMA
        )
    )


def test_held_out_accuracy(spark, model):
    page_ids = range(1000, 1200)
    classified_df = url_filter.classify_urls(
        create_documents_df(
            spark, [(page_id, site(page_id)[0]) for page_id in page_ids], PAGES_SCHEMA
        ),
        model,
    )
    expected = [(page_id, BLOCK if site(page_id)[1] else ALLOW) for page_id in page_ids]
    assert collect_sorted(classified_df, "page_id", "verdict") == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://CASINO.Test/warez?x=/en/": ("casino.test", "/warez", "test/", ALLOW),
        "https://shop.test/en/a#b": ("shop.test", "/en/a", "shop.test/en/", BLOCK),
        "https://m.shop.test/en/": ("m.shop.test", "/en/", "shop.test/en/", BLOCK),
        "https://a.www.shop.test/en/1": (
            "a.www.shop.test",
            "/en/1",
            "www.shop.test/en/",
            ALLOW,
        ),
        "https://workshop.test/en/": ("workshop.test", "/en/", "test/", ALLOW),
        "https://shop.test/EN/": ("shop.test", "/EN/", "test/", ALLOW),
        "https://twice.test/": ("twice.test", "/", "twice.test/", BLOCK),
        "a\nb://É.test/x://y\n": ("É.test", "/x://y\n", "test/", ALLOW),
        "https://x-casino.test?/": ("x-casino.test", "", None, BLOCK),
    }
    classified_df = url_filter.classify_urls(
        create_documents_df(spark, list(enumerate(cases)), PAGES_SCHEMA), model, RULES
    )
    assert [row[1:5] for row in collect_sorted(classified_df)] == list(cases.values())


def test_rules_dataframe_and_rules_list_give_same_results(spark, model):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/é", "/x/"], k=rng.randint(0, 3)))

    rules = [
        *RULES,
        *(
            Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
            for _ in range(25)
        ),
    ]
    urls = [
        None,
        "",
        "https://twice.test/",
        *("http://" + "".join(generate_host_and_path()) for _ in range(400)),
    ]
    pages_df = create_documents_df(
        spark, [*enumerate(urls), (2, urls[2]), (None, urls[2])], PAGES_SCHEMA
    )
    rules_df = create_documents_df(
        spark,
        [
            *map(tuple, rules * 2),
            (BLOCK, None, "/"),
            (None, "a", ""),
            (BLOCK, "b", None),
        ],
        RULES_SCHEMA,
    )

    expected = collect_sorted(url_filter.classify_urls(pages_df, model, rules))
    assert len({row[3] for row in expected}) > 12
    assert (
        collect_sorted(url_filter.classify_urls(pages_df, model, rules_df)) == expected
    )


def test_host_with_many_rules_and_pages(spark, model):
    rules_df = spark.range(0, 9000, 3).selectExpr(
        "'block' AS verdict", "'tube.test' AS host", "'/' || id || '/' AS path"
    )
    pages_df = spark.range(9000).selectExpr(
        "id AS page_id", "'https://m.tube.test/' || id || '/clip' AS url"
    )
    matched_df = url_filter.classify_urls(pages_df, model, rules_df).filter(
        "rule IS NOT NULL"
    )
    assert collect_sorted(matched_df, "page_id", "rule") == [
        (page_id, f"tube.test/{page_id}/") for page_id in range(0, 9000, 3)
    ]


def test_classifies_edge_case_urls(spark, model):
    long_url = "https://news.example/" + "é/" * 100_000
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, "shop.test/en/"),
        (3, long_url + "news/"),
        (4, long_url + "warez"),
    ]
    results = collect_sorted(
        url_filter.classify_urls(
            create_documents_df(spark, rows, PAGES_SCHEMA), model, RULES
        )
    )
    intercept_score = 1 / (1 + math.exp(-model.weights[-1]))
    assert [row[1:] for row in results[:4]] == [
        (
            "",
            "",
            None,
            BLOCK if intercept_score > 0.5 else ALLOW,
            pytest.approx(intercept_score),
        )
    ] * 4
    assert results[4][-1] < results[5][-1]


def test_classification_plan_is_jvm_only_projection(spark, model, capsys):
    url_filter.classify_urls(
        spark.range(9).selectExpr("id AS page_id", "string(id) AS url"), model, RULES
    ).explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange", "Join", "RDD")
        if operator in plan
    ]


def test_empty_tables(spark):
    untrained_model = url_filter.fit(create_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        url_filter.classify_urls(
            create_documents_df(spark, [], PAGES_SCHEMA), untrained_model
        ).collect()
        == []
    )
    assert (
        url_filter.classify_urls(
            create_documents_df(spark, [(1, None)], PAGES_SCHEMA),
            untrained_model,
            create_df(spark, [], RULES_SCHEMA),
        ).count()
        == 1
    )
    assert url_filter.classify_urls(
        create_documents_df(spark, [(1, site(1)[0])], PAGES_SCHEMA), untrained_model
    ).first()[-2:] == (ALLOW, 0.5)
