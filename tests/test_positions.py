"""Row numbers over data that adaptive execution splits into many parts."""

from pyspark.sql import functions as F

from listinglens.operators.publishing import publish_listings, sort_listings
from listinglens.schemas import LISTING_FIELDS


def test_positions_follow_the_id_on_many_wide_rows(spark, tmp_dir):
    n = 300_000
    wide = spark.range(0, n, 1, 12).select(*(
        (F.format_string("HN%07d", (F.col("id") * 7919) % n) if name == "id"
         else F.map_from_arrays(F.array(F.lit("area")), F.array(F.sha2(F.col("id").cast("string"), 256))) if name == "property_info"
         else F.array(F.sha2((F.col("id") + 1).cast("string"), 512)) if name == "image_urls"
         else F.sha2((F.col("id") + 2).cast("string"), 512)).alias(name) for name in LISTING_FIELDS))
    wide.write.parquet(f"{tmp_dir}/listings")
    listings = spark.read.parquet(f"{tmp_dir}/listings")
    expected = F.format_string("HN%07d", F.col("n"))
    for rows, number, key in ((sort_listings(listings, ()), "pos", F.col("id")), (publish_listings(listings, ()), "seq", F.col("key").cast("string"))):
        found = rows.select(F.col(number).alias("n"), key.alias("id"))
        assert found.select("n").distinct().count() == n
        assert found.where(F.col("id") != expected).count() == 0
