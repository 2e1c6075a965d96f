"""Physical plans: Python only where it must run, and no cross products."""

from listinglens.operators import crawl, messages, search
from listinglens.plans import common, crawl_jobs
from listinglens.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_are_parsed_in_one_python_step(spark, sf001):
    plan = _plan(crawl.parse_pages(read_table(spark, sf001, "crawled_pages")))
    assert plan.count("ArrowEvalPython") == 1


def test_decoding_and_index_stay_in_the_jvm(spark, sf001):
    for df in (messages.decode_messages(messages.distinct_messages(common.feed(spark, sf001))),
               common.build_index(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_search_has_no_cross_product(spark, sf001):
    index = common.index(spark, sf001)
    for df in (search.search_top_k(index, common.probes(spark, sf001)), search.near_duplicate_listings(index)):
        plan = _plan(df)
        assert "FlatMapCoGroupsInPandas" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_listings_come_from_pages_parsed_once(spark, sf001):
    for job in (crawl_jobs.assemble_listings, crawl_jobs.extract_links, crawl_jobs.extract_detail_fields):
        assert "EvalPython" not in _plan(job(spark, sf001)), job.__name__
