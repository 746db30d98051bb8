"""Evaluate the models on holdout data."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmill.analytics import sales
from feedmill.operators import products
from feedmill.queries import predictions
from feedmill.queries.shop import ShopViews
from tests import odd_tables
from tests.builders import to_json_line, product, collect_sorted, sale


def make_feed_rows(
    dataset: str, records_by_hour: dict[tuple[int, int], list]
) -> list[tuple]:
    return [
        (
            f"date=2024-01-{day}/hour={hour}/{dataset}.json.gz",
            line_no,
            to_json_line(record),
        )
        for (day, hour), records in records_by_hour.items()
        for line_no, record in enumerate(records)
    ]


def test_category_imputation_accuracy_on_holdout_products(spark, sample_tables):
    tables_dir = str(sample_tables / "sf0.01")
    labels = dict(
        products.get_latest_listings(ShopViews(spark, tables_dir).checked_products())
        .select("sku", "category")
        .collect()
    )
    predicted_rows = predictions.impute_product_category(spark, tables_dir).collect()
    holdout_rows = [row for row in predicted_rows if row.subset == "holdout"]
    holdout_skus = {
        sku
        for sku, label in labels.items()
        if label and hashlib.sha256(sku.encode()).hexdigest()[0] in "0123"
    }
    assert {row.sku for row in holdout_rows} == holdout_skus
    assert {row.sku for row in predicted_rows if row.subset == "unlabelled"} == {
        sku for sku, label in labels.items() if not label
    }
    assert (
        np.mean([row.predicted_category == labels[row.sku] for row in holdout_rows])
        >= 0.7
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    skus = [f"s{i}" for i in range(30)]
    holdout_skus = {
        sku for sku in skus if hashlib.sha256(sku.encode()).hexdigest()[0] in "0123"
    }
    listings = [
        product(sku, 1, category="secret" if sku in holdout_skus else "plain")
        for sku in skus
    ] + [{"sku": "wordless"}]
    tables_dir = odd_tables.write(
        tmp_path, {"product_feed": make_feed_rows("products", {(10, 1): listings})}
    )
    actual = collect_sorted(
        predictions.impute_product_category(spark, tables_dir),
        "sku",
        "predicted_category",
    )
    assert actual == [(sku, "plain") for sku in sorted({*holdout_skus, "wordless"})]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecast_accuracy_on_holdout_date(spark, sample_tables, scale):
    hourly_forecasts = predictions.forecast_feed_volume(
        spark, str(sample_tables / scale)
    ).collect()
    assert sorted(row.feed_hour for row in hourly_forecasts) == list(range(24))
    assert sum(
        abs(row.predicted_lines - row.actual_lines) for row in hourly_forecasts
    ) <= 0.15 * sum(row.actual_lines for row in hourly_forecasts)


def test_volume_forecast_ignores_outages_spikes_and_holdout_date(spark, tmp_path):
    daily_counts = {10: 20, 11: 1, 12: 400, 14: 20, 15: 20, 16: 77}
    lines = make_feed_rows(
        "transactions", {(day, 9): [{}] * count for day, count in daily_counts.items()}
    )
    forecast_df = predictions.forecast_feed_volume(
        spark, odd_tables.write(tmp_path, {"transaction_feed": lines})
    )
    assert collect_sorted(
        forecast_df.filter("feed_hour IN (3, 9)").drop("feed_date")
    ) == [(3, 0, 0.0), (9, 77, 20.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segmentation_converges_to_compact_clusters(spark, sample_tables, scale):
    customers = predictions.customer_segments(
        spark, str(sample_tables / scale)
    ).collect()
    features = np.array(
        [
            (
                row.recency_days,
                np.log1p(row.transactions),
                np.log1p(max(float(row.revenue), 0)),
            )
            for row in customers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in customers])
    assert set(segments) == {0, 1, 2, 3}

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.5 * (features**2).sum()
    )


@pytest.mark.parametrize("buyers", [["a"], ["a", "b", "c"]])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, buyers):
    lines = make_feed_rows(
        "transactions",
        {(10, 1): [sale("t", customer_id, total_cost=-4) for customer_id in buyers]},
    )
    segments_df = predictions.customer_segments(
        spark, odd_tables.write(tmp_path, {"transaction_feed": lines})
    )
    assert collect_sorted(segments_df) == [
        (customer_id, 0, 1, -4, 0) for customer_id in buyers
    ]


def count_recommendation_hits(spark, tables_dir: str) -> tuple[int, int]:
    """Validate the recommendation lists and return (model hits, popularity baseline hits) on the holdout date."""
    shop = ShopViews(spark, tables_dir)
    erased_ids = {
        row.id
        for row in shop.final_master().filter("anonymized").select("id").collect()
    }
    items = (
        sales.explode_basket_items(shop.valid_sales())
        .select("customer_id", "sku", "feed_date")
        .toArrow()
        .to_pylist()
    )
    items = [item for item in items if item["customer_id"] not in erased_ids]
    holdout_date = max(item["feed_date"] for item in items)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for item in items:
        (holdout_purchases if item["feed_date"] == holdout_date else train_purchases)[
            item["customer_id"]
        ].add(item["sku"])
    popularity = Counter(sku for skus in train_purchases.values() for sku in skus)
    ranked_skus = sorted(popularity, key=lambda sku: (-popularity[sku], sku))

    recommendations = defaultdict(dict)
    for customer_id, rank, sku in predictions.recommend_products(
        spark, tables_dir
    ).collect():
        assert sku in popularity and sku not in train_purchases[customer_id]
        recommendations[customer_id][sku] = rank
    model_hits = baseline_hits = 0
    for customer_id, purchased_skus in train_purchases.items():
        assert sorted(recommendations[customer_id].values()) == list(
            range(1, min(5, len(popularity) - len(purchased_skus)) + 1)
        )
        model_hits += bool(
            holdout_purchases[customer_id] & recommendations[customer_id].keys()
        )
        baseline_hits += bool(
            holdout_purchases[customer_id]
            & set(
                [
                    sku
                    for sku in ranked_skus[: len(purchased_skus) + 5]
                    if sku not in purchased_skus
                ][:5]
            )
        )
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline_on_holdout_date(spark, sample_tables):
    model_hits, baseline_hits = count_recommendation_hits(
        spark, str(sample_tables / "sf0.1")
    )
    assert model_hits > baseline_hits


def test_recommendations_when_customers_purchased_nearly_all_products(spark, odd_dir):
    count_recommendation_hits(spark, odd_dir)


def test_flags_injected_anomalies_but_not_normal_purchase_patterns(spark, tmp_path):
    rng = random.Random(6)
    prices = {f"s{i}": rng.randint(3, 30) for i in range(10)}

    def make_random_sale(transaction_id: str, customer_id: str, quantity: int) -> dict:
        sku = rng.choice(list(prices))
        return sale(transaction_id, customer_id, sku, quantity, quantity * prices[sku])

    normal_sales = [
        make_random_sale("usual", f"c{rng.randrange(40)}", rng.randint(1, 3))
        for _ in range(1500)
    ]
    normal_sales += [
        make_random_sale("wholesale", "trader", rng.randint(40, 60)) for _ in range(15)
    ]
    normal_sales += [make_random_sale("return", f"c{i}", -1) for i in range(5)]
    normal_sales += [sale("dear", f"c{i}", "piano", 1, 4000) for i in range(15)]
    anomalous_sales = [
        sale("bulk", "c1", "s1", 900, 20),
        sale("slipped-point", "c2", "s2", 1, 900_000),
        sale("text", "c3", "s3", "two"),
    ]
    lines = make_feed_rows("transactions", {(10, 1): normal_sales + anomalous_sales})
    scores_df = predictions.transaction_anomaly_scores(
        spark, odd_tables.write(tmp_path, {"transaction_feed": lines})
    )
    assert scores_df.count() == len(lines)
    expected = [
        ("bulk", "quantity"),
        ("slipped-point", "total_cost"),
        ("text", "not_numeric"),
    ]
    assert (
        collect_sorted(scores_df.filter("is_anomaly"), "transaction_id", "reason")
        == expected
    )
