"""Reference SQL (DuckDB dialect) for the joined report tables, hourly jobs and report-job queries."""

from adlake.plans.entities_sql import VALID_ENTITIES_CTE
from adlake.plans.insights_sql import CURRENT_INSIGHTS_CTE

_WITH = "WITH " + CURRENT_INSIGHTS_CTE + "," + VALID_ENTITIES_CTE

_PERF = _WITH + r""",
perf AS (
  SELECT c.id, c.day, c.account_id, acc.name AS account_name, acc.corp, c.campaign_id, cp.name AS campaign_name,
         c.adset_id, s.package, a.creative_id, cr.channel, cr.code AS link_code, c.code, c.region,
         c.spend, c.clicks, c.installs
  FROM cur c
  LEFT JOIN sync_campaigns cp ON c.campaign_id = cp.id
  LEFT JOIN sync_adsets s ON c.adset_id = s.id
  LEFT JOIN sync_ads a ON c.id = a.id
  LEFT JOIN creatives_coded cr ON a.creative_id = cr.id
  LEFT JOIN sync_accounts acc ON 'act_' || c.account_id = acc.id
)
"""

AD_PERFORMANCE_SQL = _PERF + r"""
SELECT id, day, account_id, account_name, corp, campaign_id, campaign_name, adset_id, package, creative_id,
       channel, code, region, spend, clicks, installs
FROM perf
"""

CREATIVE_CHANNEL_PERFORMANCE_SQL = _PERF + r"""
SELECT link_code, channel, count(DISTINCT id) AS ads, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(installs) AS installs,
       CASE WHEN sum(installs) <> 0 THEN CAST(sum(coalesce(spend, 0)) AS DOUBLE) / sum(installs) END AS cpi
FROM perf GROUP BY link_code, channel
"""

PLATFORM_DAILY_SQL = _WITH + r"""
SELECT c.day, CASE WHEN s.package IS NOT NULL THEN 'mobile' ELSE 'web' END AS platform, c.code, c.region,
       count(*) AS rows, CAST(sum(coalesce(c.spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(c.clicks) AS clicks, sum(c.installs) AS installs
FROM cur c LEFT JOIN sync_adsets s ON c.adset_id = s.id
GROUP BY 1, 2, 3, 4
"""

VALID_ADS_SQL = _WITH + r""",
vnamed AS (
  SELECT id, CASE WHEN ok THEN lower(regexp_extract(name, '^([^_]+)_', 1)) END AS code,
         CASE WHEN ok THEN lower(regexp_extract(name, '^[^_]+_([^_]+)_', 1)) END AS region
  FROM sync_ads
)
SELECT n.id, n.code, n.region, count(*) AS insight_days, min(c.day) AS first_day, max(c.day) AS last_day
FROM vnamed n JOIN cur c ON c.id = n.id
WHERE n.code IS NOT NULL
GROUP BY n.id, n.code, n.region
"""

ACCOUNT_MONTHLY_SPEND_SQL = _WITH + r""",
m AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT id) AS active_ads,
         CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend, sum(installs) AS installs
  FROM cur GROUP BY 1, 2
)
SELECT m.account_id, m.month, o.corp, m.active_ads, m.spend, m.installs,
       CASE WHEN m.installs <> 0 THEN CAST(m.spend AS DOUBLE) / m.installs END AS cpi
FROM m LEFT JOIN owners o ON m.account_id = o.account_id
"""

BUSINESS_DAILY_SPEND_SQL = _WITH + r"""
SELECT o.business_id, c.day, any_value(o.corp) AS corp, any_value(o.dept) AS dept,
       count(DISTINCT c.account_id) AS accounts, CAST(sum(coalesce(c.spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(c.installs) AS installs
FROM cur c LEFT JOIN owners o ON c.account_id = o.account_id
GROUP BY o.business_id, c.day
"""

INSIGHT_TO_ENTITY_DRIFT_SQL = _WITH + r""",
d AS (
  SELECT c.id, c.day, c.ad_name IS DISTINCT FROM a.name AS name_differs,
         c.adset_id IS DISTINCT FROM a.adset_id AS adset_differs,
         c.campaign_id IS DISTINCT FROM a.campaign_id AS campaign_differs
  FROM cur c JOIN sync_ads a ON c.id = a.id
)
SELECT * FROM d WHERE name_differs OR adset_differs OR campaign_differs
"""

HOT_COLD_DAILY_SQL = _WITH + r"""
SELECT account_id, day, count(*) AS rows, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(clicks) AS clicks, sum(installs) AS installs
FROM cur GROUP BY account_id, day
"""
