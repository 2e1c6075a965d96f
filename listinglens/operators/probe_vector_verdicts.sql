-- validate_probe_vectors: verdict and norm of each probe vector (dimension 24)
select probe_id,
  case when vector is null then 'missing'
       when len(vector) <> 24 then 'wrong_dimension'
       when not list_bool_and(list_transform(vector, lambda x: isfinite(x))) then 'not_finite'
       when not list_bool_or(list_transform(vector, lambda x: x <> 0)) then 'zero'
       else 'ok' end as verdict,
  case when vector is not null and len(vector) = 24 and list_bool_and(list_transform(vector, lambda x: isfinite(x)))
       then sqrt(list_sum(list_transform(vector, lambda x: x::double * x::double))) end as norm
from probe_requests
