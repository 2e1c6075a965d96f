-- embed_listings: unit mean of the usable field vectors of each ok message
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
), vecs as (
  select distinct * from vector_outputs
), flags as (
  select msg_offset, title_vec as t, price_vec as p, description_vec as d, estate_id_vec as e, image_vec as i,
    (t is not null and len(t) = 24 and list_bool_and(list_transform(t, lambda x: isfinite(x))) and list_bool_or(list_transform(t, lambda x: x <> 0))) as ut,
    (p is not null and len(p) = 24 and list_bool_and(list_transform(p, lambda x: isfinite(x))) and list_bool_or(list_transform(p, lambda x: x <> 0))) as up,
    (d is not null and len(d) = 24 and list_bool_and(list_transform(d, lambda x: isfinite(x))) and list_bool_or(list_transform(d, lambda x: x <> 0))) as ud,
    (e is not null and len(e) = 24 and list_bool_and(list_transform(e, lambda x: isfinite(x))) and list_bool_or(list_transform(e, lambda x: x <> 0))) as ue,
    (i is not null and len(i) = 24 and list_bool_and(list_transform(i, lambda x: isfinite(x))) and list_bool_or(list_transform(i, lambda x: x <> 0))) as ui
  from vecs
), means as (
  select msg_offset, ut::int + up::int + ud::int + ue::int + ui::int as n, ui as image_used,
    list_transform(range(1, 25), lambda k:
        (case when ut then t[k]::double else 0 end + case when up then p[k]::double else 0 end
         + case when ud then d[k]::double else 0 end + case when ue then e[k]::double else 0 end
         + case when ui then i[k]::double else 0 end)) as s
  from flags
), embedded as (
  select msg_offset as object_id, n as fields, image_used,
    case when n > 0 and list_sum(list_transform(s, lambda y: y * y)) > 0
         then list_transform(s, lambda x: ((x / n) / (sqrt(list_sum(list_transform(s, lambda y: y * y))) / n))::float) end as vector
  from means
)
select e.object_id, e.vector, e.fields::int as fields, e.image_used from embedded e join ok on ok.msg_offset = e.object_id
