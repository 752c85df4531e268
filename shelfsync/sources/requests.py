"""Parsing of raw stock upload requests.

A request body is JSON text: one item object, or an array of item objects.
Parsing happens in the JVM with ``from_json``, so a body of many megabytes
never passes through Python, and no body is too long.  Rows sharing a
request_id are retries of one request and are taken once.

A body that is not JSON is rejected as ``invalid_json``; JSON of any other
shape (null, a number, a string, an array holding a non-object) as
``wrong_shape``.  ``[]`` is valid and yields no item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID_JSON = "invalid_json"
WRONG_SHAPE = "wrong_shape"

# Field names of an uploaded stock item.
ITEM_FIELDS = {
    "warehouse_id": "warehouseId",
    "article_id": "articleId",
    "stock_batch": "stockBatch",
}
QTY_FIELD = "qty"
CLIENT_TS_FIELD = "timestamp"

# A quantity, as a JSON number or inside a string.
_NUMBER = r"^[ \t\r\n]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"

_ITEMS = "array<struct<warehouseId:string,articleId:string,stockBatch:string,qty:string,timestamp:string>>"
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; retried copies are identical rows.

    Because copies are whole-row equal, a plain ``distinct`` keeps one of
    each.  It groups on the columns themselves, which Spark runs as a hash
    aggregate; de-duplicating on the id alone would carry the body as an
    aggregation buffer and fall back to sorting the (possibly very large)
    bodies.
    """
    return requests.select("request_id", "received_at", "body").distinct()


def _is_json(body: F.Column) -> F.Column:
    """Whether the whole text is one JSON value.

    A parser stops after the first value and ignores what follows.  So the text
    becomes the first element of an array whose second is its own digest, which
    the text can't contain: only one whole value leaves the digest in its place.
    """
    digest = F.sha2(body, 256)
    sealed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(sealed) == 2) & (F.get(sealed, F.lit(1)) == digest), F.lit(False))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Each request once, as :func:`parse_bodies` reads it."""
    return parse_bodies(distinct_requests(requests))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Requests with their ``_items`` and the ``reason`` to reject them, null for a valid body, in place of the body.

    An element that is no object makes the items, or itself, null.  Of a key
    that an object repeats, the last value counts.
    """
    parsed = requests.withColumn("_items", F.from_json("body", _ITEMS, _STRICT))
    objects = F.coalesce(F.forall("_items", lambda item: item.isNotNull()), F.lit(False))
    reason = F.when(~_is_json(F.col("body")), F.lit(INVALID_JSON)).when(~objects, F.lit(WRONG_SHAPE))
    return parsed.withColumn("reason", reason).drop("body")


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests whose body cannot be read as stock items, with the reason."""
    return rejected(parse_requests(requests))


def rejected(parsed: DataFrame) -> DataFrame:
    """:func:`request_rejects` of requests that are parsed already."""
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def _qty(text: F.Column) -> F.Column:
    """The number that a quantity reads as, or null; one too large for a double is null."""
    number = F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def payload_items(requests: DataFrame) -> DataFrame:
    """Explode valid bodies into items with their 0-based position as ``seq``.

    String fields are kept exactly; ``qty`` is a JSON number or a numeric
    string as a double, else null; ``client_ts`` is the item's own timestamp
    as text.  The request's ``received_at`` is carried along unchanged.
    """
    return _items_of(parse_requests(requests))


def _items_of(parsed: DataFrame, *more: str) -> DataFrame:
    valid = parsed.where(F.col("reason").isNull())
    exploded = valid.select(
        "request_id", "received_at", *more, F.posexplode("_items").alias("seq", "_item")
    )
    fields = [
        F.col(f"_item.{src}").alias(dst)
        for dst, src in ITEM_FIELDS.items()
    ]
    return exploded.select(
        "request_id",
        F.col("seq").cast("bigint").alias("seq"),
        *fields,
        _qty(F.col(f"_item.{QTY_FIELD}")).alias("qty"),
        F.col(f"_item.{CLIENT_TS_FIELD}").alias("client_ts"),
        "received_at",
        *more,
    )


def stamp(items: DataFrame) -> DataFrame:
    """Give every item its request's server receive time as ``snapshot_ts``.

    Any client timestamp is ignored, and the stamp comes from the stored
    receive time, never from the clock of the run, so a rerun agrees.
    """
    return items.withColumn("snapshot_ts", F.col("received_at"))


def stamped_items(requests: DataFrame) -> DataFrame:
    """Items of valid requests, stamped, in the columns of the submission log."""
    return accepted(parse_requests(requests))


def accepted(parsed: DataFrame, *more: str) -> DataFrame:
    """:func:`stamped_items` of requests that are parsed already, with ``more`` columns of the requests."""
    return stamp(_items_of(parsed, *more)).select(
        "request_id", "seq", "warehouse_id", "article_id", "stock_batch", "qty", "snapshot_ts", *more
    )
