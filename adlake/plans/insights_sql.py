"""Reference SQL (DuckDB dialect) stating what the insight jobs return.

These are independent statements of the results, written against the landed tables registered as views
under their own names; the test suite runs them and compares with the Spark jobs. They work from the base
columns with DuckDB's JSON functions and share no code with the jobs.
"""

# Parseable insight documents with their fields, validity and dead-letter reason, one row per input row.
PARSED_INSIGHTS_CTE = r"""
src AS (
  SELECT seq, report_id, account_id AS table_account_id, fetched_at, json,
         CASE WHEN json_valid(json) THEN json END AS v
  FROM insight_docs
),
objs AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM src
),
fields AS (
  SELECT seq, report_id, table_account_id, fetched_at, json, j,
         j->>'$.ad_id' AS id, j->>'$.ad_name' AS ad_name, j->>'$.adset_id' AS adset_id,
         j->>'$.campaign_id' AS campaign_id, j->>'$.account_id' AS account_id,
         j->>'$.date_start' AS ds, j->>'$.spend' AS spend_t, j->>'$.impressions' AS imp_t
  FROM objs
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN j IS NULL THEN 'unparseable'
              WHEN id IS NULL OR length(id) = 0 THEN 'no_key'
              WHEN NOT regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_strptime(ds, '%Y-%m-%d') IS NULL OR ds IS NULL THEN 'bad_date'
         END AS reason
  FROM fields
)
"""

# Action list elements of a document, with their position and converted count.
ACTION_VALUE_SQL = r"""
CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')
     THEN coalesce(TRY_CAST(regexp_extract(v, '^[+-]?[0-9]+') AS BIGINT), 0) ELSE 0 END
"""

# Current insight rows: newest valid document per (ad id, day), with name parts, spend and counts.
CURRENT_INSIGHTS_CTE = PARSED_INSIGHTS_CTE + r""",
current AS (
  SELECT * FROM parsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY seq DESC) = 1
),
acts AS (
  SELECT c.seq, CAST(e.key AS INTEGER) AS pos, e.value->>'$.action_type' AS t, e.value->>'$.value' AS v
  FROM current c, json_each(c.j, '$.actions') e
),
last_acts AS (
  SELECT seq, t, arg_max(""" + ACTION_VALUE_SQL + r""", pos) AS n FROM acts WHERE t IS NOT NULL GROUP BY seq, t
),
counts AS (
  SELECT seq,
         max(CASE WHEN t = 'link_click' THEN n END) AS clicks,
         max(CASE WHEN t = 'mobile_app_install' THEN n END) AS installs,
         map_from_entries(list((t, n) ORDER BY t)) AS action
  FROM last_acts GROUP BY seq
),
named AS (
  SELECT c.*,
         regexp_full_match(ad_name, '(?s)[A-Za-z0-9,]+_[^_]+_[^_]+_[MF0]_[0-9]+[xX][0-9]+_[^_]+(_.*)?') AS ok
  FROM current c
),
cur AS (
  SELECT n.id, n.day, CAST(n.day AS TIMESTAMP) AS date_start, n.seq, n.json, n.account_id,
         n.table_account_id, n.adset_id, n.campaign_id, n.ad_name, n.fetched_at, n.report_id,
         CASE WHEN ok THEN lower(regexp_extract(ad_name, '^([^_]+)_', 1)) END AS code,
         CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_([^_]+)_', 1)) END AS region,
         CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_([^_]+)_', 1)) END AS creative,
         CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_([^_]+)_', 1)) END AS gender,
         CASE WHEN ok THEN TRY_CAST(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_([0-9]+)[xX]', 1) AS INTEGER) END AS age_min,
         CASE WHEN ok THEN TRY_CAST(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_[0-9]+[xX]([0-9]+)_', 1) AS INTEGER) END AS age_max,
         CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_[^_]+_([^_]+)', 1)) END AS audience,
         coalesce(k.action, MAP {}) AS action,
         TRY_CAST(spend_t AS DECIMAL(18,2)) AS spend,
         TRY_CAST(imp_t AS BIGINT) AS impressions,
         coalesce(k.clicks, 0) AS clicks,
         coalesce(k.installs, 0) AS installs
  FROM named n LEFT JOIN counts k ON n.seq = k.seq
)
"""

LOAD_DAILY_INSIGHTS_SQL = "WITH " + CURRENT_INSIGHTS_CTE + r"""
SELECT id, date_start, account_id, code, region, creative, gender, age_min, age_max, audience,
       action, spend, impressions, clicks, installs, json
FROM cur
"""

AD_NAME_PARTS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
names AS (SELECT DISTINCT ad_name FROM parsed WHERE j IS NOT NULL AND ad_name IS NOT NULL),
m AS (
  SELECT ad_name,
         regexp_full_match(ad_name, '(?s)[A-Za-z0-9,]+_[^_]+_[^_]+_[MF0]_[0-9]+[xX][0-9]+_[^_]+(_.*)?') AS ok
  FROM names
)
SELECT ad_name,
       CASE WHEN ok THEN lower(regexp_extract(ad_name, '^([^_]+)_', 1)) END AS code,
       CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_([^_]+)_', 1)) END AS region,
       CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_([^_]+)_', 1)) END AS creative,
       CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_([^_]+)_', 1)) END AS gender,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_([0-9]+)[xX]', 1) AS INTEGER) END AS age_min,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_[0-9]+[xX]([0-9]+)_', 1) AS INTEGER) END AS age_max,
       CASE WHEN ok THEN lower(regexp_extract(ad_name, '^[^_]+_[^_]+_[^_]+_[^_]+_[^_]+_([^_]+)', 1)) END AS audience
FROM m
"""

INSIGHT_ACTION_MAPS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
one AS (SELECT DISTINCT seq, j FROM parsed WHERE j IS NOT NULL),
acts AS (
  SELECT o.seq, CAST(e.key AS INTEGER) AS pos, e.value->>'$.action_type' AS t, e.value->>'$.value' AS v
  FROM one o, json_each(o.j, '$.actions') e
),
conv AS (SELECT seq, pos, t, """ + ACTION_VALUE_SQL + r""" AS n FROM acts WHERE t IS NOT NULL),
last_acts AS (SELECT seq, t, arg_max(n, pos) AS n FROM conv GROUP BY seq, t),
maps AS (SELECT seq, map_from_entries(list((t, n) ORDER BY t)) AS actions FROM last_acts GROUP BY seq),
firsts AS (
  SELECT seq,
         arg_min(n, pos) FILTER (WHERE t = 'link_click') AS click,
         arg_min(n, pos) FILTER (WHERE t = 'mobile_app_install') AS install
  FROM conv GROUP BY seq
)
SELECT o.seq, coalesce(m.actions, MAP {}) AS actions, f.click, f.install
FROM one o LEFT JOIN maps m ON o.seq = m.seq LEFT JOIN firsts f ON o.seq = f.seq
"""

INSIGHT_QUALITY_COUNTS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
one AS (SELECT DISTINCT ON (seq) * FROM parsed),
copies AS (SELECT table_account_id, count(*) - count(DISTINCT seq) AS repeated_rows FROM insight_docs_rows GROUP BY 1),
top AS (SELECT id, day, max(seq) AS top_seq FROM one WHERE reason IS NULL GROUP BY id, day)
SELECT o.table_account_id AS account_id,
       count(*) AS total,
       count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE reason = 'no_key') AS no_ad_id,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NULL AND (ad_name IS NULL OR NOT regexp_full_match(ad_name,
             '(?s)[A-Za-z0-9,]+_[^_]+_[^_]+_[MF0]_[0-9]+[xX][0-9]+_[^_]+(_.*)?'))) AS unparsed_name,
       count(*) FILTER (WHERE reason IS NULL AND TRY_CAST(spend_t AS DECIMAL(18,2)) IS NULL) AS no_spend,
       count(*) FILTER (WHERE reason IS NULL AND seq <> t.top_seq) AS superseded,
       any_value(c.repeated_rows) AS repeated_rows
FROM one o
LEFT JOIN top t ON o.id = t.id AND o.day = t.day
LEFT JOIN copies c ON o.table_account_id = c.table_account_id
GROUP BY o.table_account_id
""".replace("insight_docs_rows", "(SELECT account_id AS table_account_id, seq FROM insight_docs)")

LATE_ARRIVALS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
one AS (SELECT DISTINCT ON (seq) * FROM parsed WHERE reason IS NULL),
d AS (
  SELECT table_account_id AS account_id,
         date_diff('day', day, CAST(timezone('UTC', fetched_at) AS DATE)) AS delay_days
  FROM one
)
SELECT account_id, count(*) AS rows, count(*) FILTER (WHERE delay_days > 7) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay_days > 7) / count(*) AS late_share
FROM d GROUP BY account_id
"""

RESTATEMENT_DELTAS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
one AS (SELECT DISTINCT ON (seq) * FROM parsed WHERE reason IS NULL),
acts AS (
  SELECT o.seq, CAST(e.key AS INTEGER) AS pos, e.value->>'$.action_type' AS t, e.value->>'$.value' AS v
  FROM one o, json_each(o.j, '$.actions') e
),
inst AS (
  SELECT seq, arg_max(""" + ACTION_VALUE_SQL + r""", pos) AS installs
  FROM acts WHERE t = 'mobile_app_install' GROUP BY seq
),
r AS (
  SELECT o.id, o.day, o.seq, TRY_CAST(o.spend_t AS DECIMAL(18,2)) AS spend, coalesce(i.installs, 0) AS installs
  FROM one o LEFT JOIN inst i ON o.seq = i.seq
),
g AS (
  SELECT id, day, count(*) AS versions,
         first(spend ORDER BY seq ASC) AS first_spend, first(spend ORDER BY seq DESC) AS last_spend,
         first(installs ORDER BY seq ASC) AS first_installs, first(installs ORDER BY seq DESC) AS last_installs
  FROM r GROUP BY id, day
)
SELECT id, day, versions, first_spend, last_spend, CAST(last_spend - first_spend AS DECIMAL(19,2)) AS spend_change,
       first_installs, last_installs
FROM g WHERE versions >= 2
"""

REPORT_LOAD_COUNTS_SQL = "WITH " + PARSED_INSIGHTS_CTE + r""",
one AS (SELECT DISTINCT ON (seq) * FROM parsed),
win AS (
  SELECT id, day, max(seq) AS top_seq FROM one WHERE reason IS NULL GROUP BY id, day
)
SELECT o.report_id,
       count(*) AS received,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(DISTINCT (o.id, o.day)) FILTER (WHERE reason IS NULL) AS ad_days,
       count(DISTINCT (o.id, o.day)) FILTER (WHERE reason IS NULL AND o.seq = w.top_seq) AS current,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM one o LEFT JOIN win w ON o.id = w.id AND o.day = w.day
GROUP BY o.report_id
"""

LOOKBACK_DAYS_SQL = "WITH " + CURRENT_INSIGHTS_CTE + r"""
SELECT id, day, account_id, spend FROM cur
WHERE day BETWEEN CAST(DATE '2024-03-31' - INTERVAL 1 MONTH AS DATE) AND DATE '2024-03-31'
"""
