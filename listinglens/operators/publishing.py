"""Publishing listings: ordering by id and turning listings into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.positions import number_rows
from ..schemas import LISTING_FIELDS


def sort_listings(listings: DataFrame, tie_cols=("page_no", "link_pos"), out: str = "pos") -> DataFrame:
    """Listings in ascending id order, numbered from 0 in ``out``.

    Ids compare as binary UTF-8 text (no trimming or case folding); equal
    ids keep their input order given by ``tie_cols``.  Listings without an
    id are left out.  The sort is a range-partitioned shuffle, and the
    numbering adds per-partition offsets rather than a one-task window.
    """
    ordered = listings.where(F.col("id").isNotNull()).orderBy("id", *tie_cols)
    return number_rows(ordered, out)


def listing_value(listing_cols=LISTING_FIELDS):
    """UTF-8 JSON bytes of the listing object, nulls written as null."""
    body = F.to_json(F.struct(*[F.col(c) for c in listing_cols]), {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def publish_listings(listings: DataFrame, tie_cols=("page_no", "link_pos")) -> DataFrame:
    """Keyed messages for the listing topic: ``seq, key, value, id``.

    ``seq`` follows id order; ``key`` is the UTF-8 id and ``value`` the
    JSON object of all six listing fields.
    """
    ordered = sort_listings(listings, tie_cols, out="seq")
    return ordered.select("seq", F.encode(F.col("id"), "UTF-8").alias("key"),
                          listing_value().alias("value"), "id")
