"""Queries on job telemetry."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import monitoring
from feedmill.sources.tables import Tables


def metric_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running totals of records, requests, messages and job errors by dataset, date and hour."""
    return monitoring.counters(Tables(spark, tables_dir).run_events())


def throughput_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute records per second by dataset and status, over a trailing five-minute window that slides each minute."""
    return monitoring.throughput(Tables(spark, tables_dir).run_events())


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cumulative histogram of each operation's durations."""
    return monitoring.duration_histogram(Tables(spark, tables_dir).run_events())


def duration_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact p95 duration per dataset, operation and five-minute window."""
    return monitoring.duration_p95(Tables(spark, tables_dir).run_events())


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail durations per dataset and operation over the full history."""
    return monitoring.duration_quantiles(Tables(spark, tables_dir).run_events())


def error_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive high-volume hours in which a dataset's rejection rate exceeded 10%."""
    return monitoring.error_rate_alerts(Tables(spark, tables_dir).run_events())


def scraped_counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the dashboard's throughput from scraped counters, handling counter resets on process restarts."""
    return monitoring.scraped_rates(Tables(spark, tables_dir).metric_scrapes())


def scraped_bucket_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the dashboard's p95 processing time from scraped histogram buckets."""
    return monitoring.scraped_p95(Tables(spark, tables_dir).metric_scrapes())
