-- Values of topic course-tags with their source positions, nulls skipped.
SELECT DISTINCT partition, "offset", value FROM topic_messages
WHERE topic = 'course-tags' AND value IS NOT NULL
