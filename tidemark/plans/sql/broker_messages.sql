-- Each message once with its position, broker time and value.
SELECT DISTINCT topic, partition, "offset", msg_time, value FROM topic_messages
