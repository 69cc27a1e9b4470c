-- Values of topic course-tags prefixed with '***:', with their source positions.
SELECT DISTINCT partition, "offset", '***:' || value AS value FROM topic_messages
WHERE topic = 'course-tags' AND value IS NOT NULL
