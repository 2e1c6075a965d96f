"""Jobs keep the rows that they can't use."""

from listinglens.operators import messages
from listinglens.plans import common, crawl_jobs, feed_jobs, result_jobs


def test_rejected_messages_are_kept_raw(spark, odd, tmp_dir):
    decoded = feed_jobs.decode_messages(spark, odd, f"{tmp_dir}/q")
    kept = {r.msg_offset: (r.reason, r.raw) for r in spark.read.parquet(f"{tmp_dir}/q").collect()}
    assert kept == {r.msg_offset: (r.reason, r.raw)
                    for r in messages.feed_rejects(common.decoded_feed(spark, odd)).collect()}
    assert kept.keys() == {r.msg_offset for r in decoded.where("status != 'ok'").collect()} and kept


def test_crawl_and_result_jobs_write_rejects(spark, odd, tmp_dir):
    for job in (crawl_jobs.extract_links, crawl_jobs.assemble_listings, result_jobs.read_results):
        job(spark, odd, f"{tmp_dir}/{job.__name__}")
        assert "reason" in spark.read.parquet(f"{tmp_dir}/{job.__name__}").columns
