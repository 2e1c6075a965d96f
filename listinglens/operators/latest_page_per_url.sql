-- fetch_pages: latest fetch per URL; the body only for status 200
with ranked as (
  select *, row_number() over (partition by url order by fetched_at desc, page_id desc) as rn
  from crawled_pages
)
select url, page_id, status, case when status = 200 then content end as content, error,
       coalesce(status = 200, false) and content is not null as ok
from ranked where rn = 1
