"""Reference SQL (DuckDB dialect) stating what the monitoring jobs return; see ``insights_sql``."""

from adlake.plans.entities_sql import VALID_ENTITIES_CTE
from adlake.plans.hourly_sql import HOURLY_CTE
from adlake.plans.insights_sql import CURRENT_INSIGHTS_CTE

PAUSE_CANDIDATES_SQL = "WITH " + HOURLY_CTE + "," + VALID_ENTITIES_CTE + r""",
days AS (SELECT CAST(max(time) AS DATE) AS as_of FROM hourly)
SELECT ad_id, arg_max(struct_pack(a := account_id), time).a AS account_id,
       CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend, sum(coalesce(click, 0)) AS clicks,
       count(*) AS hours, max(time) AS last_time
FROM hourly, days
WHERE CAST(time AS DATE) BETWEEN as_of - 1 AND as_of
  AND ad_id NOT IN (SELECT id FROM ecur WHERE feed = 'ad' AND j->>'$.effective_status' <> 'ACTIVE')
GROUP BY ad_id HAVING sum(coalesce(spend, 0)) >= 10 AND sum(coalesce(install, 0)) = 0
"""

LAUNCH_COHORTS_SQL = "WITH " + CURRENT_INSIGHTS_CTE + r""",
launches AS (SELECT id, min(day) AS launch FROM cur GROUP BY id),
sizes AS (SELECT date_trunc('month', launch) AS launch_month, count(*) AS launched FROM launches GROUP BY 1),
weeks AS (
  SELECT date_trunc('month', launch) AS launch_month, CAST((day - launch) // 7 AS INTEGER) AS week,
         count(DISTINCT id) AS active_ads, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
         sum(clicks) AS clicks, sum(installs) AS installs
  FROM cur JOIN launches USING (id) GROUP BY 1, 2
)
SELECT CAST(launch_month AS DATE) AS launch_month, week, launched, active_ads, spend, clicks, installs,
       CASE WHEN installs <> 0 THEN CAST(spend AS DOUBLE) / installs END AS cpi
FROM weeks JOIN sizes USING (launch_month)
"""

BUDGET_PACING_SQL = "WITH " + CURRENT_INSIGHTS_CTE + "," + VALID_ENTITIES_CTE + r""",
spent AS (
  SELECT adset_id, day, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend
  FROM cur WHERE length(adset_id) > 0 GROUP BY adset_id, day
),
versions AS (
  SELECT id, seq, CAST(fetched_at AS TIMESTAMP) AS fetched_at, j->>'$.status' AS status,
         CASE WHEN regexp_full_match(j->>'$.daily_budget', '[0-9]+')
              THEN CAST(TRY_CAST(j->>'$.daily_budget' AS BIGINT) / 100 AS DECIMAL(18,2)) END AS budget
  FROM evalid WHERE feed = 'adset'
)
SELECT adset_id, day, spend, status, budget, CAST(spend AS DOUBLE) / nullif(CAST(budget AS DOUBLE), 0) AS used
FROM spent LEFT JOIN versions ON id = adset_id AND fetched_at < CAST(day + 1 AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY adset_id, day ORDER BY seq DESC NULLS LAST) = 1
"""

DOCUMENT_FIELDS_SQL = r"""
WITH landed AS (
  SELECT feed AS source, seq, fetched_at, json FROM entity_docs
  UNION SELECT 'insight', seq, fetched_at, json FROM insight_docs
  UNION SELECT 'hourly', seq, fetched_at, json FROM hourly_docs
),
checked AS (SELECT source, seq, fetched_at, CASE WHEN json_valid(json) THEN json END AS v FROM landed),
objects AS (SELECT * FROM checked WHERE json_type(v) = 'OBJECT'),
totals AS (SELECT source, count(*) AS n FROM objects GROUP BY source),
fields AS (
  SELECT source, seq, fetched_at, e.key AS field,
         CASE WHEN e.type IN ('ARRAY', 'BOOLEAN', 'NULL', 'OBJECT') THEN lower(e.type)
              WHEN e.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS type
  FROM objects, json_each(v) e
)
SELECT source, field, count(*) AS documents, any_value(n) - count(*) AS missing,
       list_sort(list(DISTINCT type)) AS types, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields JOIN totals USING (source) GROUP BY source, field
"""
