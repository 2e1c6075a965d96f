-- picture_search_session: each pick's hit with the archived pictures of its listing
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
), covers as (
  select o.msg_offset, o.image_urls[1] as cover_url from ok o
), cover_pictures as (
  select c.msg_offset, c.cover_url, p.body as image from covers c
  left join (select pictures.url, pictures.body from pictures join available using (url)) p on p.url = c.cover_url
), idx as (
  select o.msg_offset as object_id, o.id as estate_id, o.title, o.price, o.description, o.image_urls,
         cp.image is not null as has_image, cp.image, emb.vector
  from ok o join cover_pictures cp using (msg_offset) left join embedded emb on emb.object_id = o.msg_offset
), probes as (
  select probe_id, vector from probe_requests where (vector is not null and len(vector) = 24 and list_bool_and(list_transform(vector, lambda x: isfinite(x))) and list_bool_or(list_transform(vector, lambda x: x <> 0)))
), h as (
  select * from (
    select probe_id, object_id, estate_id, certainty,
           row_number() over (partition by probe_id order by certainty desc, estate_id, object_id)::int as rank
    from (select p.probe_id, x.object_id, x.estate_id,
                 (1 + list_cosine_similarity(p.vector::double[], x.vector::double[])) / 2 as certainty
          from probes p, idx x where x.vector is not null)
    where certainty >= 0.6
  ) where rank <= 10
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
select s.pick_id, s.probe_id, h.rank, h.estate_id, x.title, x.price, h.certainty, st.slot, st.object_key
from hit_selections s join h on h.probe_id = s.probe_id and h.rank = s.position + 1
join idx x on x.object_id = h.object_id
join store st on st.estate_id = h.estate_id and st.slot between 0 and 2
