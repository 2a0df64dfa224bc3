"""Reference SQL (DuckDB dialect) for the dead-letter job."""

from adlake.plans.insights_sql import PARSED_INSIGHTS_CTE

DEAD_LETTERS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
ent AS (
  SELECT seq, fetched_at, CASE WHEN json_valid(json) THEN json END AS v FROM entity_docs
),
ent2 AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM ent),
hs AS (SELECT seq, fetched_at, CASE WHEN json_valid(json) THEN json END AS v FROM hourly_docs),
hs2 AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM hs),
hs3 AS (
  SELECT seq, fetched_at, j, j->>'$.ad_id' AS ad_id, j->>'$.date_start' AS ds,
         substr(j->>'$.hourly_stats_aggregated_by_advertiser_time_zone', 1, 8) AS hh
  FROM hs2
)
SELECT DISTINCT 'insight_docs' AS source, seq, reason, fetched_at FROM parsed WHERE reason IS NOT NULL
UNION ALL
SELECT 'entity_docs', seq, CASE WHEN j IS NULL THEN 'unparseable' ELSE 'no_key' END, fetched_at
FROM ent2 WHERE j IS NULL OR coalesce(length(j->>'$.id'), 0) = 0
UNION ALL
SELECT 'hourly_docs', seq,
       CASE WHEN j IS NULL THEN 'unparseable'
            WHEN coalesce(length(ad_id), 0) = 0 THEN 'no_key'
            WHEN NOT coalesce(regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            ELSE 'bad_hour' END,
       fetched_at
FROM hs3
WHERE j IS NULL OR coalesce(length(ad_id), 0) = 0
   OR NOT coalesce(regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL, false)
   OR NOT coalesce(regexp_full_match(hh, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
"""
