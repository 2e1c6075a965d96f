-- stream_gallery_archive: per (id, slot), the candidate from the highest offset that wrote it
with msgs as (
  select msg_offset, any_value(value) as value, any_value(published_at) as published_at
  from feed_messages group by msg_offset
), texts as (
  select msg_offset, published_at, try(decode(value)) as txt from msgs
), docs as (
  select msg_offset, published_at,
    case when txt is not null and json_valid(txt) and json_type(txt::json) = 'OBJECT' then txt::json end as doc
  from texts
), ok as (
  select * from (
    select msg_offset, published_at,
    case when json_type(doc, '$.title') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.title') = 'VARCHAR' then json_extract_string(doc, '$.title')
         else json_extract(doc, '$.title')::varchar end as title,
    case when json_type(doc, '$.price') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.price') = 'VARCHAR' then json_extract_string(doc, '$.price')
         else json_extract(doc, '$.price')::varchar end as price,
    case when json_type(doc, '$.description') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.description') = 'VARCHAR' then json_extract_string(doc, '$.description')
         else json_extract(doc, '$.description')::varchar end as description,
    case when json_type(doc, '$.id') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.id') = 'VARCHAR' then json_extract_string(doc, '$.id')
         else json_extract(doc, '$.id')::varchar end as id,
    case when json_type(doc, '$.image_urls') = 'ARRAY'
         then list_transform(json_extract(doc, '$.image_urls[*]'),
                             lambda x: case when json_type(x) = 'NULL' then null
                                       when json_type(x) = 'VARCHAR' then json_extract_string(x, '$')
                                       else x::varchar end) end as image_urls,
    case when json_type(doc, '$.property_info') = 'OBJECT'
         then map_from_entries(list_transform(json_keys(doc, '$.property_info'),
              lambda k: {'key': k, 'value': case when json_type(doc -> '$.property_info' -> k) = 'NULL' then null
                                          when json_type(doc -> '$.property_info' -> k) = 'VARCHAR'
                                          then json_extract_string(doc -> '$.property_info', k)
                                          else (doc -> '$.property_info' -> k)::varchar end})) end as property_info
    from docs where doc is not null
  ) where id is not null
), pictures as (
  select url, arg_max_null(content, (fetched_at, fetch_id)) as body
  from picture_fetches group by url
), available as (
  select url from pictures
  where left(hex(body), 24) like '89504E470D0A1A0A%' or left(hex(body), 24) like 'FFD8FF%'
     or left(hex(body), 24) like '474946383761%' or left(hex(body), 24) like '474946383961%'
     or (left(hex(body), 24) like '52494646%' and substr(left(hex(body), 24), 17, 8) = '57454250')
), candidates as (
  select o.msg_offset, o.id as estate_id, u.pos - 1 as src_pos, u.url
  from ok o, unnest(o.image_urls[1:3]) with ordinality as u(url, pos)
  where u.url is not null
), slots as (
  select c.msg_offset, c.estate_id,
         (row_number() over (partition by c.msg_offset order by c.src_pos) - 1)::int as slot,
         c.src_pos::int as src_pos, c.url
  from candidates c join available a on a.url = c.url
), archive as (
  select s.estate_id, s.slot,
         arg_max(s.msg_offset, s.msg_offset) as msg_offset, arg_max(s.src_pos, s.msg_offset) as src_pos,
         arg_max(s.url, s.msg_offset) as url
  from slots s group by s.estate_id, s.slot
), store as (
  select a.*, a.estate_id || '/' || a.slot::varchar || '.png' as object_key, p.body as content
  from archive a join pictures p on p.url = a.url
)
select estate_id, slot, msg_offset, src_pos, url, object_key, content from store
