-- latest_listing_state: one row per id from its highest-offset ok message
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
)
select id, arg_max_null(title, msg_offset) as title, arg_max_null(price, msg_offset) as price,
       arg_max_null(image_urls, msg_offset) as image_urls, arg_max_null(property_info, msg_offset) as property_info,
       arg_max_null(description, msg_offset) as description, count(*) as messages,
       min(msg_offset) as first_offset, max(msg_offset) as last_offset
from ok group by id
