-- vector_quality_report: per field, counts of missing, mis-sized, non-finite, zero and usable vectors
with rows as (
  select msg_offset, any_value(title_vec) as title_vec, any_value(price_vec) as price_vec,
         any_value(description_vec) as description_vec, any_value(estate_id_vec) as estate_id_vec,
         any_value(image_vec) as image_vec
  from vector_outputs group by msg_offset
), stacked as (
  select 'title_vec' as field, title_vec as v from rows union all
  select 'price_vec', price_vec from rows union all
  select 'description_vec', description_vec from rows union all
  select 'estate_id_vec', estate_id_vec from rows union all
  select 'image_vec', image_vec from rows
), judged as (
  select field, case when v is null then 'missing'
    when len(v) <> 24 then 'wrong_dimension'
    when not list_bool_and(list_transform(v, lambda x: isfinite(x))) then 'not_finite'
    when not list_bool_or(list_transform(v, lambda x: x <> 0)) then 'zero'
    else 'ok' end as verdict
  from stacked
)
select field, count(*) as rows,
  count(*) filter (where verdict = 'missing') as missing,
  count(*) filter (where verdict = 'wrong_dimension') as wrong_dimension,
  count(*) filter (where verdict = 'not_finite') as not_finite,
  count(*) filter (where verdict = 'zero') as zero,
  count(*) filter (where verdict = 'ok') as usable
from judged group by field
