-- store_inventory: listing id and slot of each store key of the form <id>/<slot>.png
select object_key,
  case when regexp_matches(object_key, '^([^/]+)/([012])\.png$') then regexp_extract(object_key, '^([^/]+)/([012])\.png$', 1) end as estate_id,
  case when regexp_matches(object_key, '^([^/]+)/([012])\.png$') then regexp_extract(object_key, '^([^/]+)/([012])\.png$', 2)::int end as slot,
  regexp_matches(object_key, '^([^/]+)/([012])\.png$') as valid,
  size_bytes, last_modified
from gallery_objects
