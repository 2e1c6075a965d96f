-- search_top_k: per usable probe, the 10 index objects with certainty (1 + cosine) / 2 >= 0.6
with msgs as (
  select msg_offset, any_value(value) as value from feed_messages group by msg_offset
), docs as (
  select msg_offset, try(decode(value)) as txt from msgs
), objs as (
  select msg_offset,
    case when json_type(txt::json, '$.id') in ('OBJECT', 'ARRAY', 'NULL') then null
         when json_type(txt::json, '$.id') = 'VARCHAR' then json_extract_string(txt::json, '$.id')
         else json_extract(txt::json, '$.id')::varchar end as estate_id
  from docs
  where txt is not null and json_valid(txt) and json_type(txt::json) = 'OBJECT'
), vecs as (
  select msg_offset, any_value(title_vec) as t, any_value(price_vec) as p, any_value(description_vec) as d,
         any_value(estate_id_vec) as e, any_value(image_vec) as i
  from vector_outputs group by msg_offset
), flags as (
  select msg_offset, t, p, d, e, i,
    t is not null and len(t) = 24 and list_bool_and(list_transform(t, lambda x: isfinite(x))) and list_bool_or(list_transform(t, lambda x: x <> 0)) as ut,
    p is not null and len(p) = 24 and list_bool_and(list_transform(p, lambda x: isfinite(x))) and list_bool_or(list_transform(p, lambda x: x <> 0)) as up,
    d is not null and len(d) = 24 and list_bool_and(list_transform(d, lambda x: isfinite(x))) and list_bool_or(list_transform(d, lambda x: x <> 0)) as ud,
    e is not null and len(e) = 24 and list_bool_and(list_transform(e, lambda x: isfinite(x))) and list_bool_or(list_transform(e, lambda x: x <> 0)) as ue,
    i is not null and len(i) = 24 and list_bool_and(list_transform(i, lambda x: isfinite(x))) and list_bool_or(list_transform(i, lambda x: x <> 0)) as ui
  from vecs
), means as (
  select msg_offset, ut::int + up::int + ud::int + ue::int + ui::int as n,
    list_transform(range(1, 25), lambda k: (case when ut then t[k]::double else 0 end + case when up then p[k]::double else 0 end
         + case when ud then d[k]::double else 0 end + case when ue then e[k]::double else 0 end
         + case when ui then i[k]::double else 0 end)) as s
  from flags
), idx as (
  select o.msg_offset as object_id, o.estate_id,
         list_transform(m.s, lambda x: ((x / m.n) / (sqrt(list_sum(list_transform(m.s, lambda y: y * y))) / m.n))::float) as vector
  from objs o join means m using (msg_offset)
  where o.estate_id is not null and m.n > 0 and list_sum(list_transform(m.s, lambda y: y * y)) > 0
), probes as (
  select probe_id, vector from probe_requests
  where vector is not null and len(vector) = 24 and list_bool_and(list_transform(vector, lambda x: isfinite(x)))
    and list_bool_or(list_transform(vector, lambda x: x <> 0))
), scored as (
  select p.probe_id, x.object_id, x.estate_id,
         (1 + list_cosine_similarity(p.vector::double[], x.vector::double[])) / 2 as certainty
  from probes p, idx x
), ranked as (
  select *, row_number() over (partition by probe_id order by certainty desc, estate_id, object_id) as rank
  from scored where certainty >= 0.6
)
select probe_id, rank::int as rank, object_id, estate_id, certainty from ranked where rank <= 10
