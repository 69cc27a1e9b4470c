-- Each message value with the 'richmap:' prefix; null stays null.
SELECT DISTINCT topic, partition, "offset", 'richmap:' || value AS value FROM topic_messages
