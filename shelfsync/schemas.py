"""Declared schemas of every table the sync reads or writes.

Schemas are fixed and never inferred.  All fields are nullable, because the
source store declares no field as required.
"""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DoubleType()
L = T.LongType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw HTTP uploads: one row per request, the body kept as JSON text.
STOCK_REQUESTS = _schema(("request_id", S), ("received_at", TS), ("body", S))

# Append log of stamped stock items; seq is the write order.
STOCK_SUBMISSIONS = _schema(
    ("warehouse_id", S), ("article_id", S), ("stock_batch", S),
    ("qty", D), ("snapshot_ts", TS), ("seq", L),
)

# The log as stored: items of upload requests also name their request.
LOGGED_ITEMS = T.StructType([*STOCK_SUBMISSIONS.fields, T.StructField("request_id", S, True)])

# Current stock collection, keyed by (warehouse_id, article_id, stock_batch).
STOCK = _schema(
    ("warehouse_id", S), ("article_id", S), ("stock_batch", S),
    ("qty", D), ("snapshot_ts", TS),
)

ARTICLE = _schema(
    ("id", S), ("name", S), ("code", S), ("barcodes", T.ArrayType(S)),
    ("piece_volume", D), ("package_rel", D), ("cts", TS), ("ts", TS),
)

# Uploaded articles; seq is the write order.
ARTICLE_SUBMISSIONS = _schema(
    ("seq", L), ("id", S), ("name", S), ("code", S), ("barcodes", T.ArrayType(S)),
    ("piece_volume", D), ("package_rel", D), ("received_at", TS),
)

# Writes that made the article collection what it is; seq is the log order.
ARTICLE_HISTORY = _schema(("seq", L), ("id", S), ("piece_volume", D), ("package_rel", D), ("written_at", TS))

WAREHOUSE = _schema(("id", S), ("name", S), ("code", S))

# Processing marks: one row per warehouse id, plus the row named 'Article'.
CHECKPOINTS = _schema(("name", S), ("group_name", S), ("last_ts", TS))

DIM_ARTICLE = _schema(
    ("id", L), ("xid", S), ("name", S), ("code", S), ("barcodes", S),
    ("package_rel", D), ("piece_volume", D), ("device_cts", TS),
)

DIM_WAREHOUSE = _schema(("id", L), ("xid", S), ("name", S), ("code", S))

WAREHOUSE_STOCK = _schema(
    ("stock_date", T.DateType()), ("warehouse", L), ("article", L), ("volume", T.IntegerType()),
)

CHANGES = _schema(
    ("event_id", L), ("watcher", S), ("collection", S), ("operation_type", S),
    ("document_id", S), ("event_ts", TS), ("arrived_at", TS),
)

# Requests or rows that an ingest or export leaves out, with the reason.
REJECTS = _schema(
    ("reason", S), ("request_id", S), ("warehouse_id", S), ("article_id", S),
    ("snapshot_ts", TS),
)

RUN_COUNTS = _schema(("step", S), ("action", S), ("row_count", L))

# Upload requests whose body cannot be read as stock items.
REQUEST_REJECTS = _schema(("request_id", S), ("received_at", TS), ("reason", S))

# Items of upload requests as a stream took them in; seq is the position in the request.
REQUEST_ITEMS = _schema(("request_id", S), ("seq", L), *((f.name, f.dataType) for f in STOCK_SUBMISSIONS.fields[:5]))

# Runs of sync triggers within a day, from which bursts are put together.
TRIGGER_RUNS = _schema(("watcher", S), ("first_ts", TS), ("last_ts", TS), ("change_count", L), ("day", T.DateType()))

TABLES = {
    "stock_requests": STOCK_REQUESTS,
    "stock_submissions": STOCK_SUBMISSIONS,
    "stock": STOCK,
    "article": ARTICLE,
    "article_submissions": ARTICLE_SUBMISSIONS,
    "article_history": ARTICLE_HISTORY,
    "warehouse": WAREHOUSE,
    "checkpoints": CHECKPOINTS,
    "dim_article": DIM_ARTICLE,
    "dim_warehouse": DIM_WAREHOUSE,
    "warehouse_stock": WAREHOUSE_STOCK,
    "changes": CHANGES,
    "rejects": REJECTS,
    "run_counts": RUN_COUNTS,
    "request_rejects": REQUEST_REJECTS,
    "request_items": REQUEST_ITEMS,
    "trigger_runs": TRIGGER_RUNS,
}

STOCK_KEY = ["warehouse_id", "article_id", "stock_batch"]
FACT_KEY = ["stock_date", "warehouse", "article"]

# Name of the checkpoint row that holds the article high-water mark.
ARTICLE_MARK = "Article"
