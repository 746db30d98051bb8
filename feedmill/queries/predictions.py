"""Queries that train a model on the tables and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.analytics import deliveries, sales
from feedmill.datasets import PRODUCTS, TRANSACTIONS
from feedmill.models import anomalies, capacity, categories, recommendations, segments
from feedmill.operators import keyed
from feedmill.queries.shop import ShopViews
from feedmill.sources.scratch import eager_checkpoint


def impute_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and for a 25% holdout of the rest, used for evaluation."""
    examples = eager_checkpoint(
        categories.build_examples(ShopViews(spark, tables_dir).records(PRODUCTS))
    )
    model = categories.CategoryModel.fit(examples.filter("subset = 'train'"))
    return model.predict(
        examples.filter("subset != 'train'").select("sku", "subset", "words")
    ).drop("words")


def fit_run_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each operation's fixed and per-record cost for capacity planning."""
    return capacity.fit_duration(ShopViews(spark, tables_dir).run_events())


def forecast_feed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the latest date's hourly sales volume from earlier dates and return it with the actuals."""
    return capacity.backtest_volume(
        eager_checkpoint(
            deliveries.aggregate_hourly_volume(
                ShopViews(spark, tables_dir).files(TRANSACTIONS)
            )
        )
    )


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group buyers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        sales.aggregate_buyer_totals(ShopViews(spark, tables_dir).valid_sales())
    )


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend five new products to each non-anonymized buyer. The latest date is held out for evaluation."""
    shop = ShopViews(spark, tables_dir, reused=[PRODUCTS])
    anonymized_ids = (
        shop.final_master().filter("anonymized").selectExpr("id AS customer_id")
    )
    all_purchases = (
        sales.explode_basket_items(shop.valid_sales())
        .select("customer_id", "sku", "feed_date")
        .distinct()
    )
    purchases = eager_checkpoint(
        keyed.lookup(all_purchases, anonymized_ids, ["customer_id"], "left_anti")
    )
    train_df = purchases.filter(
        col("feed_date") < purchases.select(F.max("feed_date")).scalar()
    )
    categorized_df = shop.checked_products().filter("has_sku AND category != ''")
    return recommendations.recommend(
        train_df, keyed.get_latest_per_key(categorized_df, ["sku"], ["category"])
    )


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid sale by how anomalous its quantity or total is for both its buyer and its product."""
    return anomalies.score_sales(ShopViews(spark, tables_dir).valid_sales())
