SELECT api_name, status, duration, fetched_at AS "timestamp" FROM feed_responses
