"""Reference SQL (DuckDB dialect) for the API reply jobs."""

REPLIES_CTE = r"""
rsrc AS (
  SELECT reply_id, request_id, account_id, feed, page_limit, content_type, body,
         CASE WHEN json_valid(body) THEN body END AS v
  FROM api_replies
),
robj AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM rsrc),
rkind AS (
  SELECT *,
         CASE WHEN j IS NOT NULL AND json_exists(j, '$.error') THEN 'error'
              WHEN NOT starts_with(lower(coalesce(content_type, '')), 'application/json') OR j IS NULL THEN 'unreadable'
              ELSE 'row' END AS kind,
         CASE WHEN j IS NOT NULL AND json_exists(j, '$.error') THEN j->>'$.error.message' END AS message
  FROM robj
),
rclass AS (
  SELECT reply_id, request_id, account_id, feed, page_limit, kind, message,
         CASE WHEN kind = 'error' AND (starts_with(message, 'Please reduce the amount of data you''re asking for, then retry your request')
                                       OR starts_with(message, 'An unknown error occurred')) AND page_limit > 1 THEN 'shrink'
              WHEN kind = 'error' THEN 'fail'
              WHEN kind = 'unreadable' THEN 'retry' END AS action
  FROM rkind
),
rrows AS (
  SELECT r.reply_id, r.request_id, r.account_id, r.feed, CAST(e.key AS INTEGER) AS pos, e.value->>'$.id' AS id
  FROM rkind r, json_each(r.j, '$.data') e
  WHERE r.kind = 'row' AND json_type(r.j, '$.data') = 'ARRAY'
  UNION ALL
  SELECT reply_id, request_id, account_id, feed, 0 AS pos, j->>'$.id' AS id
  FROM rkind WHERE kind = 'row' AND coalesce(json_type(j, '$.data'), 'NULL') <> 'ARRAY'
),
rfailed AS (
  SELECT request_id, any_value(account_id) AS account_id, any_value(feed) AS feed
  FROM rclass GROUP BY request_id
  HAVING count(*) FILTER (WHERE action = 'fail') > 0 OR count(*) FILTER (WHERE action = 'retry') >= 7
)
"""

CLASSIFY_ERRORS_SQL = "WITH " + REPLIES_CTE + r"""
SELECT reply_id, request_id, action, message,
       CAST(CASE WHEN action = 'shrink' THEN page_limit // 2 ELSE page_limit END AS INTEGER) AS next_limit
FROM rclass WHERE action IS NOT NULL
"""

COMPLETE_ACCOUNT_BATCHES_SQL = "WITH " + REPLIES_CTE + r"""
SELECT reply_id, pos, account_id, feed, request_id, id FROM rrows r
WHERE NOT EXISTS (SELECT 1 FROM rfailed f WHERE f.account_id = r.account_id AND f.feed = r.feed)
"""

REQUEST_OUTCOMES_SQL = "WITH " + REPLIES_CTE + r""",
cnt AS (SELECT reply_id, count(*) AS n FROM rrows GROUP BY reply_id)
SELECT c.request_id, any_value(c.account_id) AS account_id, any_value(c.feed) AS feed, count(*) AS replies,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE action = 'shrink') AS shrinks,
       count(*) FILTER (WHERE action = 'retry') AS retries,
       CAST(arg_max(page_limit, c.reply_id) AS INTEGER) AS final_limit,
       CASE WHEN count(*) FILTER (WHERE action = 'fail') > 0 OR count(*) FILTER (WHERE action = 'retry') >= 7 THEN 'failed'
            WHEN arg_max(kind, c.reply_id) = 'row' THEN 'complete' ELSE 'incomplete' END AS outcome
FROM rclass c LEFT JOIN cnt n ON c.reply_id = n.reply_id
GROUP BY c.request_id
"""
