"""Cluster capacity planning: operation duration models and volume forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from feedmill.analytics import monitoring


def fit_duration(events_df: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on record count per operation: fixed overhead plus a per-record cost."""
    records_vary = "min(records) < max(records)"
    duration_varies = "min(duration_s) < max(duration_s)"
    measured_df = events_df.filter(f"{monitoring.HAS_DURATION} AND records IS NOT NULL")
    return (
        monitoring.distinct_events(measured_df, "operation", "records", "duration_s")
        .groupBy("operation")
        .agg(
            expr("count(*) AS events"),
            expr(
                f"IF({records_vary}, regr_intercept(duration_s, records), NULL) AS base_seconds"
            ),
            expr(
                f"IF({records_vary}, regr_slope(duration_s, records), NULL) AS seconds_per_record"
            ),
            expr(
                f"IF({records_vary} AND {duration_varies}, regr_r2(duration_s, records), NULL) AS r_squared"
            ),
        )
    )


def forecast_hourly_volume(history_df: DataFrame) -> DataFrame:
    """Forecast ``predicted_lines`` for each hour of a typical day from ``feed_date, feed_hour, line_count``.

    Counts more than a factor of two from the hour's median are dropped as outliers (outages or spikes). The mean of
    the rest is as robust as the median and less noisy. Each window partition holds only one row per date.
    """
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY line_count)").over(
        Window.partitionBy("feed_hour")
    )
    return (
        history_df.withColumn("median", median)
        .filter("line_count BETWEEN median / 2 AND median * 2")
        .groupBy("feed_hour")
        .agg(expr("avg(line_count) AS predicted_lines"))
    )


def backtest_volume(history_df: DataFrame) -> DataFrame:
    """Return actual and predicted line counts for all 24 hours of the latest date, forecasting from earlier dates."""
    latest_date_df = history_df.selectExpr("max(feed_date) AS feed_date").filter(
        "feed_date IS NOT NULL"
    )
    forecast_df = forecast_hourly_volume(
        history_df.join(latest_date_df, "feed_date", "left_anti")
    )
    return (
        latest_date_df.selectExpr("feed_date", "explode(sequence(0, 23)) AS feed_hour")
        .join(history_df, ["feed_date", "feed_hour"], "left")
        .join(forecast_df, "feed_hour", "left")
        .selectExpr(
            "feed_date",
            "feed_hour",
            "coalesce(line_count, 0) AS actual_lines",
            "coalesce(predicted_lines, 0) AS predicted_lines",
        )
    )
