"""Batch loading of feed files: validate, write the zones, record counts and upsert the reference tables.

A load processes any number of dates in one pass by including the date in its join keys. Loads are idempotent: each
write overwrites only the delivered hour partitions, and reference entries never revert to an older version.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    current_timestamp,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedmill.datasets import CUSTOMERS, ERASURES, PRODUCTS, TRANSACTIONS
from feedmill.functions import paths
from feedmill.operators import (
    bitmaps,
    counts,
    customers,
    entries,
    erasure,
    products,
    records,
    transactions,
)
from feedmill.operators.checks import CHECKS
from feedmill.plans.run_log import RunLog, get_operation_name, build_idempotency_key
from feedmill.session import run_concurrently
from feedmill.sources.lake import Lake, Roots
from feedmill.sources.landing import LoadInput, Period
from feedmill.sources.scratch import JSON_CODEC, Scratch
from feedmill.sources.zones import hour_folder

logger = logging.getLogger(__name__)

ALL_DATES = Period()

# An hour partition written without a shuffle gets at most one extra file per this many lines.
_MIN_LINES_PER_FILE = 20_000


def process_customers(
    spark: SparkSession, roots: Roots, period: Period = ALL_DATES
) -> None:
    """Load the customer files into output, quarantine and the customer master."""
    load_files(Lake(spark, roots), {CUSTOMERS: period})


def process_products(
    spark: SparkSession, roots: Roots, period: Period = ALL_DATES
) -> None:
    """Load the product files into output, quarantine, the snapshot and the product store."""
    load_files(Lake(spark, roots), {PRODUCTS: period})


def process_transactions(
    spark: SparkSession, roots: Roots, period: Period = ALL_DATES
) -> None:
    """Load the transaction files into output and quarantine, using prices from the same date's product files."""
    load_files(Lake(spark, roots), {TRANSACTIONS: period})


def apply_erasures(
    spark: SparkSession,
    roots: Roots,
    period: Period = ALL_DATES,
    run_at: datetime | None = None,
) -> None:
    """Mask the master records that match the period's erasure requests."""
    load_files(Lake(spark, roots), {ERASURES: period}, run_at)


def load_files(
    lake: Lake, periods: Mapping[str, Period], run_at: datetime | None = None
) -> None:
    """Load each dataset's period from the input root. Unreadable files are logged as error events and skipped.

    A failed write does not block the other datasets or the erasures; its error is raised after they finish.
    """
    with RunLog(lake, build_idempotency_key(periods.items())) as log, Scratch(
        lake.spark, JSON_CODEC
    ) as scratch:
        with log.timed(None, "read"):
            load_input = lake.input.read(scratch, _get_required_periods(periods))
        _BatchLoad(lake, load_input, periods, scratch, log).run(
            run_at or datetime.now(UTC)
        )


def load_lines(
    lake: Lake,
    load_input: LoadInput,
    periods: Mapping[str, Period],
    run_at: datetime | None = None,
) -> None:
    """Load each dataset's period from lines that are already in a table."""
    with RunLog(lake, build_idempotency_key(periods.items())) as log, Scratch(
        lake.spark, JSON_CODEC
    ) as scratch:
        _BatchLoad(lake, load_input, periods, scratch, log).run(
            run_at or datetime.now(UTC)
        )


def get_file_states(lake: Lake) -> DataFrame:
    """Return each file's state ('loaded', 'empty' or 'unreadable') and counts from its most recent load."""
    ledger = lake.file_ledger.read().groupBy("dataset", "source_file")
    return ledger.agg(
        expr("max_by(struct(* EXCEPT (dataset, source_file)), loaded_at) AS last")
    ).selectExpr(
        "dataset",
        "source_file",
        "last.state",
        "last.processed",
        "last.valid + last.successful AS accepted",
        "last.invalid + last.failed AS rejected",
        "last.records_anonymized",
    )


def refresh_snapshot(
    lake: Lake, feed_date: date, feed_hour: int, valid_products: DataFrame
) -> None:
    """Overwrite the snapshot with an hour's valid products (from ``with_details``), unless the snapshot is newer."""
    label = "T".join(hour_folder(feed_date, feed_hour))
    if label >= lake.product_snapshot.label():
        lake.product_snapshot.replace(valid_products, label)


def log_rewrites(
    lake: Lake, rewrites: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Append new rewrites to the erasure log and return all logged rewrites for the period's requests."""
    due_range = [
        min(day, date.max - timedelta(days=1)) + timedelta(days=1)
        for day in (period.start, period.end)
    ]
    log = lake.erasure_log
    log.append(
        rewrites.join(
            log.read_between(*due_range),
            ["applied_on", *records.LINE_KEY_COLUMNS, "id"],
            "left_anti",
        )
    )
    return log.read_between(*due_range)


def _get_required_periods(periods: Mapping[str, Period]) -> dict[str, Period]:
    """Return the periods to read. Pricing sales needs the full day's catalog, even when loading a single hour."""
    if TRANSACTIONS not in periods:
        return dict(periods)
    spans = [
        periods[dataset] for dataset in (PRODUCTS, TRANSACTIONS) if dataset in periods
    ]
    return {
        **periods,
        PRODUCTS: Period(
            min(span.start for span in spans), max(span.end for span in spans)
        ),
    }


def _find_colocated_hours(df: DataFrame) -> list[tuple[str, str]]:
    """Return the hours that need no shuffle to avoid small files. An input table may be in any order."""
    with_partition_id = df.select(
        "date_folder", "hour_folder", spark_partition_id().alias("task")
    )
    is_colocated = expr(
        f"count(DISTINCT task) <= 1 + count(*) div {_MIN_LINES_PER_FILE} AS few"
    )
    hours = (
        with_partition_id.groupBy("date_folder", "hour_folder")
        .agg(is_colocated)
        .filter("few")
    )
    return [(hour.date_folder, hour.hour_folder) for hour in hours.collect()]


class _BatchLoad:
    """A single batch load. Each feed is parsed once into a scratch table that all of its writes reuse."""

    def __init__(
        self,
        lake: Lake,
        load_input: LoadInput,
        periods: Mapping[str, Period],
        scratch: Scratch,
        log: RunLog,
    ):
        self._lake = lake
        self._intake = load_input
        self._periods = periods
        self._scratch = scratch
        self._log = log
        self._checked: dict[str, DataFrame] = {}
        self._rewrites: DataFrame | None = None
        self._files: list[dict] = []
        self._failures: list[Exception] = []
        self._shuffled: set[str] = set()

    def run(self, run_at: datetime) -> None:
        for file in self._intake.unreadable:
            self._log.error(
                file.dataset,
                get_operation_name(file.dataset),
                file.feed_date,
                file.feed_hour,
            )
        self._attempt(
            *[
                (name, partial(self._check, name))
                for name in CHECKS.keys() & _get_required_periods(self._periods)
            ]
        )
        self._raise_first_failure()

        # Steps that read the master must run before it is updated.
        self._attempt_loaded(
            (TRANSACTIONS, self._check_sales),
            (ERASURES, self._find_rewrites),
            (PRODUCTS, self._write_products),
            (PRODUCTS, self._update_product_store),
            (CUSTOMERS, partial(self._write_zones, CUSTOMERS)),
        )
        final_steps = (
            [(TRANSACTIONS, self._write_sales)] if TRANSACTIONS in self._checked else []
        )
        if self._rewrites is None:
            self._attempt_loaded(
                *final_steps, (CUSTOMERS, partial(self._update_master, run_at))
            )
        else:
            self._attempt_loaded(*final_steps, (ERASURES, partial(self._erase, run_at)))
        self._write_counts()
        self._raise_first_failure()

    def _attempt(self, *steps: tuple[str, Callable[[], object]]) -> None:
        """Run steps concurrently, timed per dataset. Failures are recorded without stopping the other steps."""

        def run_step(dataset: str, step: Callable[[], object]) -> None:
            try:
                with self._log.timed(dataset, get_operation_name(dataset)):
                    step()
            except Exception as error:
                logger.error("A step of the %s load failed: %r", dataset, error)
                self._failures.append(error)

        run_concurrently(
            self._lake.spark, *[partial(run_step, *step) for step in steps]
        )

    def _attempt_loaded(self, *steps: tuple[str, Callable[[], object]]) -> None:
        self._attempt(
            *[(dataset, step) for dataset, step in steps if dataset in self._periods]
        )

    def _raise_first_failure(self) -> None:
        if self._failures:
            raise self._failures[0]

    def _parsed(self, dataset: str) -> DataFrame:
        """Parse the dataset's lines for its period. The result is empty if this load does not need the dataset."""
        period = _get_required_periods(self._periods).get(dataset)
        lines = records.filter_dated_lines(
            self._intake.lines.filter(f"dataset = '{dataset}'")
        )
        return records.parse(lines.filter(period.condition() if period else "false"))

    def _check(self, dataset: str) -> None:
        validated = CHECKS[dataset](self._parsed(dataset))
        if dataset == PRODUCTS:
            validated = products.with_details(validated)
        if dataset != ERASURES:
            validated = records.with_document(validated)
        if dataset not in self._periods:
            # These products are only used to price sales, so prune their text columns.
            validated = validated.select(
                "feed_date", "arrival", "sku", "has_sku", *products.PRICING_FIELDS
            )
        self._checked[dataset] = self._scratch.keep(
            validated.drop("record", "line_text")
        )

    def _loaded(self, dataset: str) -> DataFrame:
        return self._checked[dataset].filter(self._periods[dataset].condition())

    def _customers(self) -> DataFrame:
        return (
            self._checked[CUSTOMERS]
            if CUSTOMERS in self._checked
            else customers.check(self._parsed(CUSTOMERS))
        )

    def _check_sales(self) -> None:
        first_seen = customers.get_first_seen(
            self._lake.master.read(), self._customers().filter("has_id")
        )
        lineage = {"_line_no": expr("arrival.line_no")}
        sales = transactions.normalize(self._parsed(TRANSACTIONS))
        drafts = transactions.to_drafts(
            sales, lineage, ["dataset", *records.HOUR_COLUMNS, "arrival"]
        )
        drafts = self._scratch.keep(
            drafts.withColumn("row_no", monotonically_increasing_id())
        )
        violations = self._scratch.keep(
            transactions.find_violations(
                drafts,
                products.build_daily_catalog(self._checked[PRODUCTS]),
                first_seen,
            )
        )
        # Join three flag bits per sale onto the drafts instead of shuffling about 100 bytes of text per row.
        flags = self._scratch.keep(
            bitmaps.pack_flags(violations.select("row_no", *transactions.FLAG_COLUMNS))
        )
        if drafts.count() <= bitmaps.MOST_ROWS_TO_BROADCAST:
            flags = broadcast(flags)
        else:
            self._shuffled.add(TRANSACTIONS)
        self._checked[TRANSACTIONS] = (
            bitmaps.with_flags(drafts, flags)
            .transform(transactions.with_faults, violations, self._scratch.keep)
            .select("*", "arrival.source_file")
            .transform(transactions.with_document, lineage)
            .select(
                *counts.FILE_KEY,
                "arrival",
                "errors",
                "unknown_customer",
                "unknown_sku",
                "document",
            )
        )

    def _write_sales(self) -> None:
        hourly_counts = self._write_zones(
            TRANSACTIONS,
            unknown_customers="unknown_customer",
            unknown_skus="unknown_sku",
        )
        for measure in ("unknown_customers", "unknown_skus"):
            if total := sum(stats[measure] for stats in hourly_counts.values()):
                logger.warning(
                    "%d sales name %s; see their _warnings",
                    total,
                    measure.replace("_", " "),
                )

    def _write_products(self) -> None:
        hourly_counts = self._write_zones(PRODUCTS)
        if latest := max(
            (hour for hour, stats in hourly_counts.items() if stats["processed"]),
            default=None,
        ):
            hour_filter = Period(latest[0], *latest).condition()
            refresh_snapshot(
                self._lake,
                *latest,
                self._checked[PRODUCTS].filter(f"{hour_filter} AND {records.IS_VALID}"),
            )

    def _update_product_store(self) -> None:
        updates = self._loaded(PRODUCTS).filter("has_sku")
        self._lake.product_store.update(
            lambda store: products.upsert(store, updates, entries.FILE_CHANNEL),
            keys=updates,
        )

    def _find_rewrites(self) -> None:
        versions = erasure.build_daily_versions(
            self._lake.master.read(), self._checked.get(CUSTOMERS)
        )
        self._rewrites = self._scratch.keep(
            erasure.find_rewrites(versions, self._checked[ERASURES])
        )

    def _erase(self, run_at: datetime) -> None:
        # Write the log first: once masked, the master no longer shows which customers an email matched. The log also
        # holds earlier runs' rewrites for these requests, so a rerun never lowers the counts.
        logged_rewrites = log_rewrites(
            self._lake, self._rewrites, self._periods[ERASURES]
        )
        file_counts = counts.count_requests(
            self._checked[ERASURES], logged_rewrites, counts.FILE_KEY
        )
        run_concurrently(
            self._lake.spark,
            partial(self._update_master, run_at),
            partial(self._count, ERASURES, file_counts),
        )

    def _update_master(self, run_at: datetime) -> None:
        updates = self._customers().filter("has_id")
        rewrites = self._rewrites

        def apply_changes(master: DataFrame) -> DataFrame:
            merged = customers.upsert(master, updates)
            return (
                merged
                if rewrites is None
                else erasure.apply_rewrites(
                    merged, rewrites, entries.FILE_CHANNEL, run_at
                )
            )

        ids = (
            updates.select("id")
            if rewrites is None
            else updates.select("id").union(rewrites.select("id"))
        )
        self._lake.master.update(apply_changes, keys=ids)

    def _write_zones(
        self, dataset: str, **flags: str
    ) -> dict[tuple[date, int], Counter]:
        output, quarantine = self._lake.zones(dataset)
        df = self._loaded(dataset).withColumns(paths.hour_folders())
        hourly_counts, _, _ = run_concurrently(
            self._lake.spark,
            partial(
                self._count, dataset, counts.count_lines(df, counts.FILE_KEY, **flags)
            ),
            partial(output.gathered(self._gathered_hours(dataset, df)).write, df),
            partial(quarantine.write, df),
        )
        output.write_empty(
            hour_folder(*hour)
            for hour, stats in hourly_counts.items()
            if stats["valid"] == 0
        )
        quarantine.write_empty(
            hour_folder(*hour)
            for hour, stats in hourly_counts.items()
            if stats["invalid"] == stats["malformed"]
        )
        return hourly_counts

    def _gathered_hours(self, dataset: str, df: DataFrame) -> list[tuple[str, str]]:
        """Return the hours whose rows are still colocated: read from a single file, or stored together in a table."""
        if not self._intake.files:
            return _find_colocated_hours(df.filter(records.IS_VALID))
        dated_files = (
            file
            for file in self._intake.files
            if file.dataset == dataset and file.feed_date
        )
        files_per_hour = Counter(
            hour_folder(file.feed_date, file.feed_hour) for file in dated_files
        )
        return (
            []
            if dataset in self._shuffled
            else [hour for hour, count in files_per_hour.items() if count == 1]
        )

    def _count(
        self, dataset: str, file_counts: DataFrame
    ) -> dict[tuple[date, int], Counter]:
        """Buffer one ledger row per file of the dataset, then log and return the counts for each delivered hour."""
        input_files = (file for file in self._intake.files if file.dataset == dataset)
        files = {
            file["source_file"]: file
            for file in self._without_lines(input_files, "empty")
        }
        files |= {
            file.source_file: {**file.asDict(), "state": "loaded"}
            for file in file_counts.collect()
        }
        self._files += files.values()

        hourly_counts = defaultdict(Counter)
        for file in files.values():
            hourly_counts[file["feed_date"], file["feed_hour"]].update(
                {measure: file[measure] for measure in counts.MEASURES}
            )
        for hour, stats in hourly_counts.items():
            self._log.verdicts(
                dataset,
                stats["processed"],
                stats["valid"] + stats["successful"],
                stats["records_anonymized"],
                *hour,
            )
        return hourly_counts

    def _without_lines(self, files: Iterable[Row], state: str) -> list[dict]:
        return [
            {
                **{name: file[name] for name in counts.FILE_KEY},
                **dict.fromkeys(counts.MEASURES, 0),
                "state": state,
            }
            for file in files
            if file.dataset in self._periods
            and self._periods[file.dataset].holds(file.feed_date, file.feed_hour)
        ]

    def _write_counts(self) -> None:
        if files := [
            *self._files,
            *self._without_lines(self._intake.unreadable, "unreadable"),
        ]:
            ledger = self._lake.spark.createDataFrame(pa.Table.from_pylist(files))
            run_concurrently(
                self._lake.spark,
                partial(
                    self._lake.file_ledger.append,
                    ledger.withColumn("loaded_at", current_timestamp()),
                ),
                partial(
                    self._lake.counts.write,
                    counts.aggregate_by_hour(ledger.filter("state != 'unreadable'")),
                ),
            )
