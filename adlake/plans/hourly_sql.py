"""Reference SQL (DuckDB dialect) for the hourly jobs."""

from adlake.plans.insights_sql import CURRENT_INSIGHTS_CTE

HOURLY_CTE = r"""
hsrc AS (SELECT seq, fetched_at, json, CASE WHEN json_valid(json) THEN json END AS v FROM hourly_docs),
hobj AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM hsrc),
hf AS (
  SELECT seq, fetched_at, j, j->>'$.ad_id' AS ad_id, j->>'$.ad_name' AS ad_name, j->>'$.account_id' AS account_id,
         j->>'$.spend' AS spend_t, j->>'$.date_start' AS ds,
         substr(j->>'$.hourly_stats_aggregated_by_advertiser_time_zone', 1, 8) AS hh
  FROM hobj
),
hp AS (
  SELECT *,
         CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END AS day,
         regexp_full_match(hh, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS hour_ok
  FROM hf
),
hvalid AS (
  SELECT *, CAST(day AS TIMESTAMP) + to_seconds(CAST(substr(hh, 1, 2) AS INTEGER) * 3600
            + CAST(substr(hh, 4, 2) AS INTEGER) * 60 + CAST(substr(hh, 7, 2) AS INTEGER)) AS time
  FROM hp WHERE j IS NOT NULL AND length(ad_id) > 0 AND day IS NOT NULL AND hour_ok
),
hlatest AS (SELECT * FROM hvalid QUALIFY row_number() OVER (PARTITION BY ad_id, time ORDER BY seq DESC) = 1),
hacts AS (
  SELECT h.seq, CAST(e.key AS INTEGER) AS pos, e.value->>'$.action_type' AS t, e.value->>'$.value' AS v
  FROM hlatest h, json_each(h.j, '$.actions') e
),
hfirst AS (
  SELECT seq,
         arg_min(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')
                 THEN coalesce(TRY_CAST(regexp_extract(v, '^[+-]?[0-9]+') AS BIGINT), 0) ELSE 0 END, pos)
           FILTER (WHERE t = 'mobile_app_install') AS install,
         arg_min(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')
                 THEN coalesce(TRY_CAST(regexp_extract(v, '^[+-]?[0-9]+') AS BIGINT), 0) ELSE 0 END, pos)
           FILTER (WHERE t = 'link_click') AS click
  FROM hacts GROUP BY seq
),
hourly AS (
  SELECT h.ad_id, h.time, h.account_id, h.ad_name, TRY_CAST(h.spend_t AS DECIMAL(18,2)) AS spend, f.install, f.click
  FROM hlatest h LEFT JOIN hfirst f ON h.seq = f.seq
)
"""

COLLECT_HOURLY_SPEND_SQL = "WITH " + HOURLY_CTE + "SELECT * FROM hourly"

HOURLY_SPEND_PROFILE_SQL = "WITH " + HOURLY_CTE + r"""
SELECT account_id, CAST(hour(time) AS INTEGER) AS hour, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS spend,
       sum(coalesce(install, 0)) AS installs, sum(coalesce(click, 0)) AS clicks,
       count(DISTINCT ad_id) AS ads, count(DISTINCT CAST(time AS DATE)) AS days
FROM hourly GROUP BY 1, 2
"""

HOURLY_DAILY_RECONCILIATION_SQL = "WITH " + HOURLY_CTE + "," + CURRENT_INSIGHTS_CTE + r""",
hs AS (
  SELECT ad_id, CAST(time AS DATE) AS day, CAST(sum(coalesce(spend, 0)) AS DECIMAL(28,2)) AS hourly_spend,
         count(*) AS hours
  FROM hourly GROUP BY 1, 2
)
SELECT coalesce(hs.ad_id, c.id) AS ad_id, coalesce(hs.day, c.day) AS day, coalesce(hs.hours, 0) AS hours,
       hs.hourly_spend, c.spend AS daily_spend, CAST(hs.hourly_spend - c.spend AS DECIMAL(29,2)) AS difference
FROM hs FULL OUTER JOIN cur c ON hs.ad_id = c.id AND hs.day = c.day
"""
