"""Job telemetry, written in the schema that ``analytics.monitoring`` reads."""

import hashlib
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

import pyarrow as pa

from feedmill.datasets import ERASURES, RUN_EVENT_SCHEMA
from feedmill.sources.lake import Lake


def get_operation_name(dataset: str) -> str:
    return "erase" if dataset == ERASURES else "process"


def build_idempotency_key(parts: Iterable) -> str:
    """Return a deterministic key for a unit of work, regardless of the order of ``parts``."""
    return hashlib.sha256(repr(sorted(map(repr, parts))).encode()).hexdigest()[:32]


class RunLog:
    """Buffers a run's events (a few per dataset and hour) and writes them on exit, even if the run fails.

    Each timed operation emits one duration event, with status 'error' if it raised and 'finished' otherwise. These
    are retained for every attempt. Counts overwrite those with the same ``work`` key, so reruns are counted once.
    """

    def __init__(self, lake: Lake, work: str | None = None):
        self._lake = lake
        self._attempt = uuid.uuid4().hex
        self.work = work or self._attempt
        self._worker = lake.spark.sparkContext.applicationId
        self._events: list[dict] = []
        self._seconds: Counter = Counter()
        self._records: Counter = Counter()

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            for task, seconds in self._seconds.items():
                self._add(
                    *task, "finished", records=self._records[task], duration_s=seconds
                )
        if self._events:
            events = pa.Table.from_pylist(self._events)
            self._lake.run_events.write(
                self._lake.spark.createDataFrame(
                    events, f"{RUN_EVENT_SCHEMA}, work string"
                )
            )

    @contextmanager
    def timed(self, dataset: str | None, operation: str) -> Iterator[None]:
        """Add the block's elapsed time to the total for this dataset and operation."""
        start_time = time.monotonic()
        try:
            yield
        except Exception:
            self._add(
                dataset, operation, "error", duration_s=time.monotonic() - start_time
            )
            raise
        self._seconds[dataset, operation] += time.monotonic() - start_time

    def error(
        self,
        dataset: str,
        operation: str,
        feed_date: date | None,
        feed_hour: int | None,
    ) -> None:
        self._add(dataset, operation, "error", feed_date=feed_date, feed_hour=feed_hour)

    def count(
        self,
        dataset: str,
        operation: str,
        status: str,
        num_records: int,
        feed_date: date | None,
        feed_hour: int | None,
    ) -> None:
        """Log an hour's record count for a status. Paths outside the partition layout have no hour."""
        if status != "anonymized":
            self._records[dataset, operation] += num_records
        self._add(
            dataset,
            operation,
            status,
            feed_date=feed_date,
            feed_hour=feed_hour,
            records=num_records,
            work=self.work,
        )

    def verdicts(
        self,
        dataset: str,
        processed: int,
        accepted: int,
        anonymized: int,
        feed_date: date | None,
        feed_hour: int | None,
    ) -> None:
        """Log the validation counts for an hour's lines or messages."""
        rejected = processed - accepted
        status_counts = {"valid": accepted, "invalid": rejected}
        if dataset == ERASURES:
            status_counts = {
                "successful": accepted,
                "failed": rejected,
                "anonymized": anonymized,
            }
        for status, num_records in status_counts.items():
            self.count(
                dataset,
                get_operation_name(dataset),
                status,
                num_records,
                feed_date,
                feed_hour,
            )

    def _add(self, dataset: str | None, operation: str, status: str, **fields) -> None:
        self._events.append(
            {
                "event_id": uuid.uuid4().int >> 65,
                "event_time": datetime.now(UTC),
                "worker": self._worker,
                "dataset": dataset,
                "operation": operation,
                "feed_date": None,
                "feed_hour": None,
                "status": status,
                "records": None,
                "duration_s": None,
                "work": self._attempt,
                **fields,
            }
        )
