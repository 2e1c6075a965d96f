"""Reports over the whole system: rents of the market, and listings lost between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from . import gallery, state
from .messages import STATUS_OK

# Attribute names of the listing pages: area, district and number of bedrooms.
AREA = "Diện tích"
REPORTED_ATTRIBUTES = ["Quận", "Phòng ngủ"]

# Prices without white space: "$1,200/tháng" and "30.000.000VNĐ".
_USD_PRICE = r"(?s)^\$([0-9][0-9,]*)(?:/.*)?$"
_VND_PRICE = r"^([0-9][0-9.]*)VNĐ$"
_SQUARE_METRES = r"^([0-9]+)m2$"


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)[\s\x1c-\x1f]", "")


def _number(text: Column, pattern: str, separator: str = "") -> Column:
    """The number in text that has the given form, else null."""
    digits = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    return F.translate(digits, separator, "").cast("double")


def _medians(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``keys, n, median``: exact median of ``column`` per group.

    Equal values are counted first and the rest is sorted within the group,
    which spills to disk, so no group has to fit in memory.
    """
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    placed = counted.select(*keys, column, F.sum("_n").over(so_far).alias("_upto"),
                            F.sum("_n").over(group).alias("_total"))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col(column)))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_total"), F.col(column)))
    return placed.groupBy(*keys).agg(F.max("_total").alias("n"), ((lower + upper) / 2).alias("median"))


def rental_price_report(current: DataFrame) -> DataFrame:
    """Typical rent by district and by bedrooms, from current listings.

    ``current`` has ``price`` and ``property_info``.  Each listing with a
    price in dollars or dong counts once per attribute; a missing attribute
    is the value null.  ``median_per_m2`` covers listings that name an area.
    """
    price = _without_space(F.col("price"))
    usd, vnd = _number(price, _USD_PRICE, ","), _number(price, _VND_PRICE, ".")
    info = F.col("property_info")
    area = _number(_without_space(F.try_element_at(info, F.lit(AREA))), _SQUARE_METRES)
    attributes = F.array(*[F.struct(F.lit(name).alias("attribute"), F.try_element_at(info, F.lit(name)).alias("value"))
                           for name in REPORTED_ATTRIBUTES])
    priced = current.select(
        F.coalesce(usd, vnd).alias("rent"), F.when(usd.isNotNull(), "USD").otherwise("VND").alias("currency"),
        F.when(area > 0, area).alias("area"), F.inline(attributes)).where(F.col("rent").isNotNull())
    measures = F.array(F.struct(F.lit("rent").alias("measure"), F.col("rent").alias("amount")),
                       F.struct(F.lit("per_m2").alias("measure"), (F.col("rent") / F.col("area")).alias("amount")))
    keys = ["attribute", "value", "currency"]
    measured = priced.select(*keys, F.inline(measures)).where(F.col("amount").isNotNull())

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return _medians(measured, [*keys, "measure"], "amount").groupBy(*keys).agg(
        of("rent", "n").alias("listings"), of("rent", "median").alias("median_rent"),
        of("per_m2", "median").alias("median_per_m2"))


def audit_listing_stages(crawled: DataFrame, listings: DataFrame, index: DataFrame, pictures: DataFrame,
                         stored: DataFrame) -> DataFrame:
    """Per listing id, how far it got from crawl to feed, index and picture store.

    ``missing`` names the first stage that lacks the listing.  Every stage
    gives rows of counts that one aggregation adds up, so a listing known to
    a single stage is reported too.
    """
    counts = ["crawled", "messages", "searchable", "wanted", "stored"]

    def stage(rows: DataFrame, id_col: str, **found: Column) -> DataFrame:
        return rows.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), *[found.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    ok = listings.where(F.col("status") == STATUS_OK)
    newest = state.summarise(ok).select("id", "image_urls", F.col("last_offset").alias("msg_offset"))
    slots = gallery.select_gallery(newest, pictures).withColumn(
        "object_key", F.concat("estate_id", F.lit("/"), F.col("slot").cast("string"), F.lit(".png")))
    held = stored.select("object_key", F.lit(1).alias("held")).distinct()
    inventory = gallery.store_inventory(stored).where("valid")
    total = (stage(crawled, "id", crawled=F.lit(1))
             .unionByName(stage(ok, "id", messages=F.lit(1)))
             .unionByName(stage(index.where(F.col("vector").isNotNull()), "estate_id", searchable=F.lit(1)))
             .unionByName(stage(slots.join(held, "object_key", "left"), "estate_id", wanted=F.lit(1),
                                stored=F.coalesce("held", F.lit(0))))
             .unionByName(stage(inventory, "estate_id"))
             .groupBy("id").agg(*[F.sum(c).alias(c) for c in counts]))
    missing = (F.when(F.col("crawled") == 0, "crawl").when(F.col("messages") == 0, "feed")
               .when(F.col("searchable") == 0, "index").when(F.col("stored") < F.col("wanted"), "pictures"))
    return total.select("id", "crawled", "messages", "searchable", F.col("wanted").cast("int").alias("wanted"),
                        F.col("stored").cast("int").alias("stored"), missing.alias("missing"))
