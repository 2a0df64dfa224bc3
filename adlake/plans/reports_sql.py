"""Reference SQL (DuckDB dialect) for the report-job and webhook queries."""

from adlake.plans.insights_sql import CURRENT_INSIGHTS_CTE

STATES_CTE = r"""
states AS (
  SELECT report_id,
         arg_min(account_id, ts) AS account_id,
         arg_min(range_from, ts) AS range_from, arg_min(range_to, ts) AS range_to,
         arg_min(chunk_from, ts) AS chunk_from, arg_min(chunk_to, ts) AS chunk_to,
         min(ts) FILTER (WHERE event = 'submitted') AS submitted_at,
         min(ts) FILTER (WHERE event = 'ready') AS ready_at,
         min(ts) FILTER (WHERE event = 'written') AS written_at,
         min(ts) FILTER (WHERE event = 'failed') AS failed_at
  FROM report_events GROUP BY report_id
)
"""

SPLIT_DATE_RANGE_SQL = r"""
WITH r AS (SELECT DISTINCT range_from, range_to FROM report_events WHERE range_from <= range_to)
SELECT range_from, range_to, CAST(d AS DATE) AS chunk_from, least(CAST(d AS DATE) + 14, range_to) AS chunk_to
FROM r, unnest(generate_series(CAST(range_from AS TIMESTAMP), CAST(range_to AS TIMESTAMP), INTERVAL 15 DAY)) AS t(d)
"""

PENDING_REPORTS_SQL = "WITH " + STATES_CTE + r"""
SELECT range_from, range_to, count(*) AS pending, count(*) FILTER (WHERE failed_at IS NOT NULL) AS failed,
       list(report_id ORDER BY report_id) AS report_ids
FROM states WHERE written_at IS NULL GROUP BY range_from, range_to
"""

REPORT_LATENCY_SQL = "WITH " + STATES_CTE + r"""
SELECT report_id, account_id, submitted_at, ready_at, written_at, failed_at,
       CAST(trunc(epoch_us(ready_at) / 1e6 - epoch_us(submitted_at) / 1e6) AS BIGINT) AS ready_seconds,
       CAST(trunc(epoch_us(written_at) / 1e6 - epoch_us(ready_at) / 1e6) AS BIGINT) AS write_seconds,
       CASE WHEN ready_at IS NULL
            THEN CAST(trunc(epoch_us(TIMESTAMPTZ '2024-09-01 00:00:00+00') / 1e6 - epoch_us(submitted_at) / 1e6) AS BIGINT) END AS age_seconds
FROM states
"""

REPORT_COVERAGE_SQL = "WITH " + STATES_CTE + "," + CURRENT_INSIGHTS_CTE + r""",
cov AS (
  SELECT DISTINCT s.account_id, CAST(d AS DATE) AS day
  FROM states s, unnest(generate_series(CAST(chunk_from AS TIMESTAMP), CAST(chunk_to AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
  WHERE s.written_at IS NOT NULL
),
ins AS (SELECT DISTINCT account_id, day FROM cur)
SELECT a.account_id,
       (SELECT count(*) FROM cov WHERE cov.account_id = a.account_id) AS covered_days,
       (SELECT count(*) FROM states s WHERE s.account_id = a.account_id AND s.failed_at IS NOT NULL AND s.written_at IS NULL) AS failed_reports,
       (SELECT count(*) FROM ins WHERE ins.account_id = a.account_id) AS insight_days,
       (SELECT count(*) FROM ins WHERE ins.account_id = a.account_id
          AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.account_id = ins.account_id AND cov.day = ins.day)) AS uncovered_days
FROM (SELECT DISTINCT account_id FROM report_events) a
"""

NOTIFICATIONS_CTE = r"""
nsrc AS (SELECT delivery_id, received_at, CASE WHEN json_valid(body) THEN body END AS v FROM notifications),
nobj AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM nsrc),
nentries AS (
  SELECT n.delivery_id, e.value AS entry, json_type(e.value) AS t
  FROM nobj n, json_each(n.j, '$.entry') e
  WHERE json_type(n.j, '$.entry') = 'ARRAY'
),
nchecked AS (
  SELECT n.delivery_id, n.received_at, n.j,
         CASE WHEN n.j IS NULL OR coalesce(json_type(n.j, '$.entry'), 'NULL') <> 'ARRAY'
                   OR EXISTS (SELECT 1 FROM nentries e WHERE e.delivery_id = n.delivery_id AND e.t <> 'OBJECT')
              THEN 'malformed'
              WHEN EXISTS (SELECT 1 FROM nentries e WHERE e.delivery_id = n.delivery_id
                           AND (e.entry->>'$.id' IS NULL OR e.entry->>'$.id' NOT IN ('880000000000001', '880000000000002')))
              THEN 'foreign_app' END AS reason
  FROM nobj n
),
ndone AS (
  SELECT c.delivery_id, c.received_at, ch.value->>'$.value.report_id' AS report_id
  FROM nchecked c, json_each(c.j, '$.entry') e, json_each(e.value, '$.changes') ch
  WHERE c.reason IS NULL AND ch.value->>'$.value.verb' = 'complete' AND ch.value->>'$.value.report_id' IS NOT NULL
),
ncompleted AS (
  SELECT report_id, min(received_at) AS first_received_at, count(DISTINCT delivery_id) AS deliveries
  FROM ndone GROUP BY report_id
)
"""

VALIDATE_NOTIFICATIONS_SQL = "WITH " + NOTIFICATIONS_CTE + r"""
SELECT delivery_id, reason IS NULL AS accepted, reason FROM nchecked
"""

COMPLETED_REPORT_IDS_SQL = "WITH " + NOTIFICATIONS_CTE + "SELECT * FROM ncompleted"

MATCH_COMPLETIONS_SQL = "WITH " + NOTIFICATIONS_CTE + r""",
sub AS (
  SELECT report_id, arg_min(account_id, ts) AS account_id, arg_min(chunk_from, ts) AS chunk_from,
         arg_min(chunk_to, ts) AS chunk_to
  FROM report_events WHERE event = 'submitted' GROUP BY report_id
)
SELECT s.report_id, s.account_id, s.chunk_from, s.chunk_to, c.first_received_at AS completed_at,
       EXISTS (SELECT 1 FROM report_events w WHERE w.report_id = s.report_id AND w.event = 'written') AS already_written
FROM sub s JOIN ncompleted c ON s.report_id = c.report_id
"""
