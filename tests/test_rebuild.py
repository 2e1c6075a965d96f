"""A rebuilt index follows the feed."""

from listinglens.plans import common, feed_jobs


def test_rebuild_sees_messages_that_arrived_later(spark, sf001, tmp_dir):
    for name in ("vector_outputs", "picture_fetches"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    feed = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    feed.where("msg_offset < 60").write.parquet(f"{tmp_dir}/feed_messages.parquet")
    before = feed_jobs.rebuild_index_from_feed(spark, tmp_dir).count()
    feed.where("msg_offset between 60 and 200").write.mode("append").parquet(f"{tmp_dir}/feed_messages.parquet")
    after = feed_jobs.rebuild_index_from_feed(spark, tmp_dir)
    assert after.count() > before > 0
    assert common.index(spark, tmp_dir).count() == after.count()
    assert common.encoder_name(spark, tmp_dir) == "mm-encoder-24"
