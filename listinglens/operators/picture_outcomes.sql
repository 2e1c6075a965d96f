-- picture_fetch_health: outcome of each URL's latest attempt, with retries and recoveries
with typed as (
  select url, fetch_id, fetched_at, http_status, case
    when left(hex(content), 24) like '89504E470D0A1A0A%' then 'png'
    when left(hex(content), 24) like 'FFD8FF%' then 'jpeg'
    when left(hex(content), 24) like '474946383761%' or left(hex(content), 24) like '474946383961%' then 'gif'
    when left(hex(content), 24) like '52494646%' and substr(left(hex(content), 24), 17, 8) = '57454250' then 'webp'
  end as format
  from picture_fetches
), per_url as (
  select url,
         arg_max_null(format, (fetched_at, fetch_id)) as format,
         arg_max_null(http_status, (fetched_at, fetch_id)) as http_status,
         count(*) as attempts,
         count(*) filter (where format is null) as failed
  from typed group by url
)
select case when format is not null then format
            when http_status is null then 'timeout'
            when http_status = 200 then 'html_ok'
            else 'http_error' end as outcome,
       count(*) as urls,
       count(*) filter (where attempts > 1) as retried,
       count(*) filter (where format is not null and failed > 0) as recovered
from per_url group by 1
