-- dedupe_landed_messages: one row per topic position with its number of landed copies
select msg_offset, any_value(topic_partition) as topic_partition, any_value(msg_key) as msg_key,
       any_value(value) as value, any_value(published_at) as published_at, count(*) as copies
from feed_messages group by msg_offset
