-- read_messages: every topic position once, columns unchanged
select distinct msg_offset, topic_partition, msg_key, value, published_at from feed_messages
