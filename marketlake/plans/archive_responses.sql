WITH placed AS (
  SELECT *, body IS NOT NULL AND row_number() OVER (PARTITION BY body ORDER BY fetched_at, response_id) = 1 AS owns
  FROM feed_responses
)
SELECT api_name, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS responses,
       count(*) FILTER (body IS NULL) AS without_body, count(*) FILTER (owns) AS new_bodies,
       CAST(coalesce(sum(strlen(body)) FILTER (owns), 0) AS BIGINT) AS new_bytes
FROM placed GROUP BY ALL
