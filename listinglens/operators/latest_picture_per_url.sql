-- fetch_images: latest attempt per URL; picture bytes only when the body has a picture signature
with tried as (
  select url, fetch_id, fetched_at, content, left(hex(content), 24) as head
  from picture_fetches
), typed as (
  select *, case
    when head like '89504E470D0A1A0A%' then 'png'
    when head like 'FFD8FF%' then 'jpeg'
    when head like '474946383761%' or head like '474946383961%' then 'gif'
    when head like '52494646%' and substr(head, 17, 8) = '57454250' then 'webp'
  end as format
  from tried
), ranked as (
  select *, row_number() over (partition by url order by fetched_at desc, fetch_id desc) as rn,
         count(*) over (partition by url) as attempts
  from typed
)
select url, fetch_id, format, case when format is not null then content end as content, attempts
from ranked where rn = 1
