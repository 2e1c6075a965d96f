"""Feed messages: landing clean-up, decoding, quarantine and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.json import map_field, parse_object, text_field

# Decode outcomes of a message.
STATUS_OK = "ok"
STATUS_MISSING_ID = "missing_id"
STATUS_MALFORMED = "malformed"

FEED_COLUMNS = ["msg_offset", "topic_partition", "msg_key", "value", "published_at"]


def dedupe_landed_messages(feed: DataFrame) -> DataFrame:
    """One row per topic position, with how many times it was landed.

    Copies of a position are identical rows, so grouping on the whole row
    is grouping on the position; with plain grouping keys Spark uses a
    hash aggregation with a partial step per task, so the shuffle carries
    at most one row per position and task.
    """
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Landed messages with copies removed (one row per msg_offset).

    Copies are identical rows, so a whole-row ``distinct`` (hash
    aggregation) removes them without a sort-based aggregation of bytes.
    """
    return feed.select(*FEED_COLUMNS).distinct()


def decode_messages(messages: DataFrame, keep=("published_at", "msg_key", "value")) -> DataFrame:
    """Parse message values as listing JSON.

    Adds ``status`` ('ok', 'missing_id' or 'malformed') and the stream
    fields ``title, price, image_urls, description, id`` plus
    ``property_info``; fields are null unless the status is 'ok'.  The
    input should already hold one row per msg_offset.
    """
    fields, is_object = parse_object(F.col("value"), ["id", "title", "price", "description"],
                                     ["image_urls"], ["property_info"])
    decoded = messages.select(
        "msg_offset", *[c for c in keep if c in messages.columns],
        fields.alias("_v"), is_object.alias("_obj"))
    msg_id = text_field(F.col("_v"), "id")
    status = (F.when(~F.col("_obj"), F.lit(STATUS_MALFORMED))
              .when(msg_id.isNull(), F.lit(STATUS_MISSING_ID))
              .otherwise(F.lit(STATUS_OK)))
    decoded = decoded.withColumn("status", status)
    ok = F.col("status") == STATUS_OK

    def only_ok(c):
        return F.when(ok, c)

    return decoded.select(
        "msg_offset", "status",
        only_ok(text_field(F.col("_v"), "title")).alias("title"),
        only_ok(text_field(F.col("_v"), "price")).alias("price"),
        only_ok(F.col("_v.image_urls")).alias("image_urls"),
        only_ok(text_field(F.col("_v"), "description")).alias("description"),
        only_ok(msg_id).alias("id"),
        only_ok(map_field(F.col("_v"), "property_info")).alias("property_info"),
        *[c for c in keep if c in messages.columns],
    )


def ok_listings(feed: DataFrame) -> DataFrame:
    """Decoded listing messages with status 'ok', one per distinct offset."""
    return decode_messages(distinct_messages(feed)).where(F.col("status") == STATUS_OK)


def feed_rejects(decoded: DataFrame) -> DataFrame:
    """Messages that cannot become listings, with the reason and raw bytes."""
    return decoded.where(F.col("status") != STATUS_OK).select(
        "msg_offset", F.col("status").alias("reason"), F.col("value").alias("raw"), "published_at")


def feed_key_consistency(decoded: DataFrame) -> DataFrame:
    """Whether each decoded message's key equals the id inside it."""
    key_text = F.col("msg_key").cast("string")
    return decoded.where(F.col("status") == STATUS_OK).select(
        "msg_offset", "id", key_text.alias("key_text"),
        F.when(F.col("msg_key").isNull(), F.lit("keyless"))
        .when(key_text == F.col("id"), F.lit("match"))
        .otherwise(F.lit("mismatch")).alias("verdict"))


def listing_publish_history(messages: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per listing id: how often, when and at how many prices it was published.

    ``late`` counts messages published before some message at a lower
    offset (of any id).  That running maximum is computed with a
    two-level prefix: the maximum of each offset range first, then a
    running maximum over the (few) ranges, then within each range.
    """
    ranged = messages.select("msg_offset", "published_at")
    late_flags = _late_messages(ranged)
    ok = decoded.where(F.col("status") == STATUS_OK).select("msg_offset", "id", "price", "published_at")
    total = ok.select(F.count(F.lit(1))).scalar()
    joined = ok.join(late_flags, "msg_offset", "left")
    per_id = joined.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("price").alias("prices"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late"),
    )
    return per_id.select(
        "id", "messages", "prices", "first_published", "last_published", "late",
        (F.col("messages") / total).alias("share"))


def _late_messages(ranged: DataFrame, range_size: int = 1 << 16) -> DataFrame:
    """``(msg_offset, late)``: published before the maximum of all lower offsets."""
    from pyspark.sql import Window

    bucketed = ranged.withColumn("_r", F.floor(F.col("msg_offset") / range_size))
    range_max = bucketed.groupBy("_r").agg(F.max("published_at").alias("_rmax"))
    # Running maximum over earlier ranges; one row per range, so this window is small.
    before = range_max.withColumn(
        "_prior", F.max("_rmax").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("_r").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    flagged = bucketed.join(before.select("_r", "_prior"), "_r").withColumn(
        "_inrange", F.max("published_at").over(within))
    prior = F.greatest(F.col("_prior"), F.col("_inrange"))
    return flagged.select("msg_offset", F.coalesce(F.col("published_at") < prior, F.lit(False)).alias("late"))


def previous_deliveries(listings: DataFrame, range_size: int = 1 << 20) -> DataFrame:
    """Each 'ok' message with the previous delivery of the same id.

    Adds ``previous_offset`` and ``previous_price`` (the message of the
    same id with the highest lower offset).  A window over the whole id
    would put a republished-in-a-loop listing in one task, so offsets are
    cut into ranges: within an (id, range) the window is bounded by the
    range size, and the last delivery of each earlier range is carried
    over through a window with one row per (id, range).
    """
    from pyspark.sql import Window

    ok = listings.where(F.col("status") == STATUS_OK) if "status" in listings.columns else listings
    ranged = ok.select("id", "msg_offset", "price",
                       F.floor(F.col("msg_offset") / F.lit(range_size)).alias("_r"))
    inside = Window.partitionBy("id", "_r").orderBy("msg_offset")
    local = ranged.withColumn("_prev", F.lag(F.struct("msg_offset", "price")).over(inside))
    last = ranged.groupBy("id", "_r").agg(
        F.max_by(F.struct("msg_offset", "price"), F.col("msg_offset")).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy("id").orderBy("_r")))
    joined = local.join(carried.select("id", "_r", "_carry"), ["id", "_r"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select("id", "msg_offset", "price", prev["msg_offset"].alias("previous_offset"),
                         prev["price"].alias("previous_price"))


def listing_price_changes(listings: DataFrame, range_size: int = 1 << 20) -> DataFrame:
    """Deliveries whose price text differs from the previous delivery of the same id."""
    deliveries = previous_deliveries(listings, range_size)
    changed = F.col("previous_offset").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))
    return deliveries.where(changed)
