-- decode_messages: each distinct message parsed as listing JSON, with its decode status
with msgs as (
  select msg_offset, any_value(value) as value from feed_messages group by msg_offset
), texts as (
  select msg_offset, try(decode(value)) as txt from msgs
), docs as (
  select msg_offset,
    case when txt is not null and json_valid(txt) and json_type(txt::json) = 'OBJECT' then txt::json end as doc
  from texts
), fields as (
  select msg_offset, doc,
    case when json_type(doc, '$.title') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.title') = 'VARCHAR' then json_extract_string(doc, '$.title')
         else json_extract(doc, '$.title')::varchar end as title,
    case when json_type(doc, '$.price') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.price') = 'VARCHAR' then json_extract_string(doc, '$.price')
         else json_extract(doc, '$.price')::varchar end as price,
    case when json_type(doc, '$.image_urls') = 'ARRAY'
         then list_transform(json_extract(doc, '$.image_urls[*]'),
                             lambda x: case when json_type(x) = 'NULL' then null
                                       when json_type(x) = 'VARCHAR' then json_extract_string(x, '$')
                                       else x::varchar end) end as image_urls,
    case when json_type(doc, '$.description') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.description') = 'VARCHAR' then json_extract_string(doc, '$.description')
         else json_extract(doc, '$.description')::varchar end as description,
    case when json_type(doc, '$.id') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(doc, '$.id') = 'VARCHAR' then json_extract_string(doc, '$.id')
         else json_extract(doc, '$.id')::varchar end as id
  from docs
)
select msg_offset,
  case when doc is null then 'malformed' when id is null then 'missing_id' else 'ok' end as status,
  case when id is not null then title end as title,
  case when id is not null then price end as price,
  case when id is not null then image_urls end as image_urls,
  case when id is not null then description end as description,
  id
from fields
