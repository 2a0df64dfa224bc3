"""Reference SQL (DuckDB dialect) stating what the insight rollups return; see ``insights_sql``."""

from adlake.plans.insights_sql import CURRENT_INSIGHTS_CTE

_WITH = "WITH " + CURRENT_INSIGHTS_CTE

SPEND_BY_CODE_REGION_SQL = _WITH + r"""
SELECT code, region, count(*) AS rows, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(clicks) AS clicks, sum(installs) AS installs,
       CASE WHEN sum(installs) <> 0 THEN CAST(sum(coalesce(spend, 0)) AS DOUBLE) / sum(installs) END AS cpi
FROM cur GROUP BY code, region
"""

CAMPAIGN_DAILY_SPEND_SQL = _WITH + r"""
SELECT campaign_id, day, count(DISTINCT id) AS ads, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(coalesce(impressions, 0)) AS impressions, sum(clicks) AS clicks, sum(installs) AS installs
FROM cur GROUP BY campaign_id, day
"""

CPI_BY_DEMOGRAPHIC_SQL = _WITH + r"""
SELECT gender, age_min, age_max, count(DISTINCT id) AS ads,
       CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend, sum(installs) AS installs,
       CASE WHEN sum(installs) <> 0 THEN CAST(sum(coalesce(spend, 0)) AS DOUBLE) / sum(installs) END AS cpi
FROM cur GROUP BY gender, age_min, age_max
"""

TOP_ADS_BY_INSTALLS_SQL = _WITH + r""",
t AS (
  SELECT account_id, id, sum(installs) AS installs, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend
  FROM cur GROUP BY account_id, id
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, id, installs, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY installs DESC, spend DESC, id ASC) AS rank FROM t
) WHERE rank <= 10
"""

SPEND_SPIKES_SQL = _WITH + r""",
d AS (SELECT account_id, day, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend FROM cur GROUP BY 1, 2),
b AS (
  SELECT account_id, day, spend,
         CAST(coalesce(sum(spend) OVER (PARTITION BY account_id ORDER BY day
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) AS DOUBLE) / 7.0 AS baseline
  FROM d
)
SELECT account_id, day, spend, baseline, CAST(spend AS DOUBLE) / baseline AS ratio
FROM b WHERE baseline > 0 AND CAST(spend AS DOUBLE) > 3 * baseline
"""

ROLLING_AD_SPEND_SQL = _WITH + r"""
SELECT id, day,
       CAST(count(*) OVER w AS INTEGER) AS days_7d,
       CAST(sum(coalesce(spend, 0)) OVER w AS DECIMAL(28,2)) AS spend_7d,
       sum(installs) OVER w AS installs_7d
FROM cur
WINDOW w AS (PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
