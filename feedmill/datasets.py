"""Dataset names for the four feeds and DDL schemas for their supporting tables."""

CUSTOMERS = "customers"
PRODUCTS = "products"
TRANSACTIONS = "transactions"
ERASURES = "erasure-requests"
DATASETS = (CUSTOMERS, PRODUCTS, TRANSACTIONS, ERASURES)

LINE_SCHEMA = "source_file string, line_no bigint, line_text string"

MESSAGE_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"

_FILE_POSITION_FIELDS = (
    "feed_date date, feed_hour int, hour_width int, source_file string"
)
LOG_POSITION_TYPE = (
    "struct<msg_time timestamp, topic string, msg_partition bigint, msg_offset bigint>"
)
_LINEAGE_FIELDS = f"channel string, file_position struct<{_FILE_POSITION_FIELDS}>, stream_position {LOG_POSITION_TYPE}"

MASTER_SCHEMA = (
    "id string, first_name string, last_name string, email string, other_fields string, errors array<string>, "
    "anonymized boolean, anonymized_at timestamp, first_date date, loaded_date date, updates bigint, "
    f"{_LINEAGE_FIELDS}, masked_by struct<{_FILE_POSITION_FIELDS}, line_no bigint>, masked_on date"
)

_PRODUCT_FIELDS = "sku string, name string, category string, price decimal(18,6), popularity double, description string"

PRODUCT_STORE_SCHEMA = f"{_PRODUCT_FIELDS}, {_LINEAGE_FIELDS}"

PRODUCT_SNAPSHOT_SCHEMA = (
    f"feed_date date, feed_hour int, {_PRODUCT_FIELDS}, other_fields string"
)

RUN_EVENT_SCHEMA = (
    "event_id bigint, event_time timestamp, worker string, dataset string, operation string, "
    "feed_date date, feed_hour int, status string, records bigint, duration_s double"
)

METRIC_SCRAPE_SCHEMA = (
    "process_name string, scraped_at timestamp, metric string, dataset string, operation string, "
    "status string, le string, sample_value bigint"
)
