-- resolve_probe_pictures: picture source of each probe and its signature format
with pictures as (
  select url, arg_max_null(content, (fetched_at, fetch_id)) as body
  from picture_fetches group by url
), available as (
  select url from pictures
  where left(hex(body), 24) like '89504E470D0A1A0A%' or left(hex(body), 24) like 'FFD8FF%'
     or left(hex(body), 24) like '474946383761%' or left(hex(body), 24) like '474946383961%'
     or (left(hex(body), 24) like '52494646%' and substr(left(hex(body), 24), 17, 8) = '57454250')
)
select *, format is not null as usable from (
select r.probe_id,
  case when r.content is not null then 'upload' when r.image_url is not null then 'url' else 'none' end as source,
  case when r.content is not null then (case
         when left(hex(r.content), 24) like '89504E470D0A1A0A%' then 'png'
         when left(hex(r.content), 24) like 'FFD8FF%' then 'jpeg'
         when left(hex(r.content), 24) like '474946383761%' or left(hex(r.content), 24) like '474946383961%' then 'gif'
         when left(hex(r.content), 24) like '52494646%' and substr(left(hex(r.content), 24), 17, 8) = '57454250' then 'webp' end)
       when r.image_url is not null then (case
         when left(hex(p.body), 24) like '89504E470D0A1A0A%' then 'png'
         when left(hex(p.body), 24) like 'FFD8FF%' then 'jpeg'
         when left(hex(p.body), 24) like '474946383761%' or left(hex(p.body), 24) like '474946383961%' then 'gif'
         when left(hex(p.body), 24) like '52494646%' and substr(left(hex(p.body), 24), 17, 8) = '57454250' then 'webp' end)
  end as format
from probe_requests r left join pictures p on p.url = r.image_url
)
