-- crawl_refetch_drift: URLs fetched successfully more than once, distinct bodies, and whether the latest differs
with ok as (
  select url, fetched_at, page_id, sha256(content) as digest
  from crawled_pages where status = 200 and content is not null
), per_url as (
  select url, count(*) as ok_fetches, count(distinct digest) as distinct_bodies,
         arg_max(digest, (fetched_at, page_id)) as latest
  from ok group by url
)
select p.url, p.ok_fetches, p.distinct_bodies,
       exists (select 1 from ok o where o.url = p.url and o.digest <> p.latest) as latest_changed
from per_url p where p.ok_fetches > 1
