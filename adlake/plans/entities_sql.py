"""Reference SQL (DuckDB dialect) stating what the entity jobs return; see ``insights_sql``."""

# Valid entity documents (JSON object with a non-empty id) with their fields.
VALID_ENTITIES_CTE = r"""
esrc AS (
  SELECT seq, feed, account_id AS table_account_id, snapshot, fetched_at, json,
         CASE WHEN json_valid(json) THEN json END AS v
  FROM entity_docs
),
eobj AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM esrc),
evalid AS (
  SELECT seq, feed, table_account_id, snapshot, fetched_at, json, j, j->>'$.id' AS id
  FROM eobj WHERE j IS NOT NULL AND length(j->>'$.id') > 0
),
ecur AS (
  SELECT * FROM evalid QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY seq DESC) = 1
),
pairs AS (
  SELECT DISTINCT priority, account_id, business_id, corp, dept
  FROM (SELECT priority, unnest(accounts) AS account_id, business_id, corp, dept FROM business_accounts)
  WHERE account_id IS NOT NULL
),
owners AS (
  SELECT account_id,
         first(business_id ORDER BY priority) AS business_id,
         first(corp ORDER BY priority) AS corp,
         first(dept ORDER BY priority) AS dept,
         CAST(count(DISTINCT business_id) AS INTEGER) AS claims
  FROM pairs GROUP BY account_id
),
sync_ads AS (
  SELECT id, j->>'$.account_id' AS account_id, j->>'$.campaign_id' AS campaign_id,
         j->>'$.adset_id' AS adset_id, j->>'$.creative.id' AS creative_id, j->>'$.name' AS name, json,
         regexp_full_match(j->>'$.name', '(?s)[A-Za-z0-9,]+_[^_]+_[^_]+_[MF0]_[0-9]+[xX][0-9]+_[^_]+(_.*)?') AS ok
  FROM ecur WHERE feed = 'ad'
),
sync_adsets AS (
  SELECT id, j->>'$.account_id' AS account_id, j->>'$.campaign_id' AS campaign_id,
         j->>'$.promoted_object.application_id' AS application_id,
         CASE WHEN regexp_full_match(j->>'$.promoted_object.object_store_url',
                   'http://play\.google\.com/store/apps/details\?id=[A-Za-z0-9_.]*')
                   OR regexp_full_match(j->>'$.promoted_object.object_store_url', 'https://itunes\.apple\.com/app/[A-Za-z0-9_.]*')
              THEN regexp_extract(j->>'$.promoted_object.object_store_url',
                   '^(?:http://play\.google\.com/store/apps/details\?id=|https://itunes\.apple\.com/app/)([A-Za-z0-9_.]*)$', 1)
         END AS package
  FROM ecur WHERE feed = 'adset'
),
sync_creatives AS (
  SELECT id, j->>'$.account_id' AS account_id,
         coalesce(j->>'$.object_story_spec.link_data.link', j->>'$.object_story_spec.video_data.call_to_action.value.link') AS link,
         json
  FROM ecur WHERE feed = 'creative'
),
creatives_coded AS (
  SELECT *,
         CASE WHEN regexp_full_match(link, '(?s)[a-zA-Z].*&g=[a-zA-Z].*&ch=[a-zA-Z].*')
              THEN regexp_extract(link, '(?s)^[a-zA-Z].*&g=([a-zA-Z].*)&ch=([a-zA-Z].*)$', 1) END AS code,
         CASE WHEN regexp_full_match(link, '(?s)[a-zA-Z].*&g=[a-zA-Z].*&ch=[a-zA-Z].*')
              THEN regexp_extract(link, '(?s)^[a-zA-Z].*&g=([a-zA-Z].*)&ch=([a-zA-Z].*)$', 2) END AS channel
  FROM sync_creatives
),
sync_accounts AS (
  SELECT c.id, c.j->>'$.name' AS name, o.business_id, o.corp, o.dept, c.json
  FROM ecur c LEFT JOIN owners o ON regexp_replace(c.id, '^act_', '') = o.account_id
  WHERE c.feed = 'account'
),
sync_campaigns AS (
  SELECT id, j->>'$.account_id' AS account_id, j->>'$.name' AS name, j->>'$.objective' AS objective, json
  FROM ecur WHERE feed = 'campaign'
)
"""

_WITH = "WITH " + VALID_ENTITIES_CTE

CURRENT_ENTITIES_SQL = _WITH + r"""
SELECT feed, id, seq, table_account_id AS account_id, snapshot, fetched_at, json FROM ecur
"""

BUSINESS_ACCOUNT_PAIRS_SQL = _WITH + "SELECT priority, account_id, business_id, corp, dept FROM pairs"

ACCOUNT_BUSINESS_SQL = _WITH + r"""
SELECT a.id, o.business_id, o.corp, o.dept, coalesce(o.claims, 0) AS claims
FROM (SELECT DISTINCT id FROM evalid WHERE feed = 'account') a
LEFT JOIN owners o ON regexp_replace(a.id, '^act_', '') = o.account_id
"""

LIST_ACCOUNTS_SQL = _WITH + r"""
SELECT DISTINCT snapshot, id, j->>'$.name' AS name FROM evalid WHERE feed = 'account'
"""

_ROSTER = _WITH + r""",
la AS (SELECT DISTINCT snapshot, id, j->>'$.name' AS name FROM evalid WHERE feed = 'account'),
snaps AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM la)),
diff AS (
  SELECT s.snapshot, c.id, c.name, 'added' AS change
  FROM snaps s JOIN la c ON c.snapshot = s.snapshot
  WHERE s.prev IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM la p WHERE p.snapshot = s.prev AND p.id = c.id AND p.name IS NOT DISTINCT FROM c.name)
  UNION ALL
  SELECT s.snapshot, p.id, p.name, 'removed' AS change
  FROM snaps s JOIN la p ON p.snapshot = s.prev
  WHERE NOT EXISTS (
    SELECT 1 FROM la c WHERE c.snapshot = s.snapshot AND p.id = c.id AND p.name IS NOT DISTINCT FROM c.name)
)
"""

ACCOUNT_ROSTER_DIFF_SQL = _ROSTER + "SELECT snapshot, id, name, change FROM diff"

ROSTER_COUNTS_SQL = _ROSTER + r"""
SELECT t.snapshot,
       (SELECT count(*) FROM diff d WHERE d.snapshot = t.snapshot AND change = 'added') AS added,
       (SELECT count(*) FROM diff d WHERE d.snapshot = t.snapshot AND change = 'removed') AS removed,
       t.total
FROM (SELECT snapshot, count(*) AS total FROM la GROUP BY snapshot) t
"""

SYNC_ACCOUNTS_SQL = _WITH + "SELECT id, name, business_id, corp, dept, json FROM sync_accounts"

SYNC_CAMPAIGNS_SQL = _WITH + "SELECT id, account_id, name, objective, json FROM sync_campaigns"

SYNC_AUDIENCES_SQL = _WITH + r"""
SELECT id, j->>'$.account_id' AS account_id, j->>'$.name' AS name, j->>'$.subtype' AS subtype,
       TRY_CAST(j->>'$.approximate_count' AS BIGINT) AS approximate_count, json
FROM ecur WHERE feed = 'audience'
"""

SYNC_ADS_SQL = _WITH + r"""
SELECT id, account_id, campaign_id, adset_id, creative_id,
       CASE WHEN ok THEN lower(regexp_extract(name, '^([^_]+)_', 1)) END AS code,
       CASE WHEN ok THEN lower(regexp_extract(name, '^[^_]+_([^_]+)_', 1)) END AS region,
       CASE WHEN ok THEN lower(regexp_extract(name, '^[^_]+_[^_]+_([^_]+)_', 1)) END AS creative,
       CASE WHEN ok THEN lower(regexp_extract(name, '^[^_]+_[^_]+_[^_]+_([^_]+)_', 1)) END AS gender,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(name, '^[^_]+_[^_]+_[^_]+_[^_]+_([0-9]+)[xX]', 1) AS INTEGER) END AS age_min,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(name, '^[^_]+_[^_]+_[^_]+_[^_]+_[0-9]+[xX]([0-9]+)_', 1) AS INTEGER) END AS age_max,
       CASE WHEN ok THEN lower(regexp_extract(name, '^[^_]+_[^_]+_[^_]+_[^_]+_[^_]+_([^_]+)', 1)) END AS audience,
       json
FROM sync_ads
"""

SYNC_CREATIVES_SQL = _WITH + "SELECT id, account_id, link, code, channel, json FROM creatives_coded"

CREATIVE_CHANNELS_SQL = _WITH + r""",
links AS (
  SELECT DISTINCT coalesce(j->>'$.object_story_spec.link_data.link',
                           j->>'$.object_story_spec.video_data.call_to_action.value.link') AS link
  FROM evalid WHERE feed = 'creative'
)
SELECT link,
       CASE WHEN regexp_full_match(link, '(?s)[a-zA-Z].*&g=[a-zA-Z].*&ch=[a-zA-Z].*')
            THEN regexp_extract(link, '(?s)^[a-zA-Z].*&g=([a-zA-Z].*)&ch=([a-zA-Z].*)$', 1) END AS code,
       CASE WHEN regexp_full_match(link, '(?s)[a-zA-Z].*&g=[a-zA-Z].*&ch=[a-zA-Z].*')
            THEN regexp_extract(link, '(?s)^[a-zA-Z].*&g=([a-zA-Z].*)&ch=([a-zA-Z].*)$', 2) END AS channel
FROM links WHERE link IS NOT NULL
"""

AD_SET_PACKAGES_SQL = _WITH + r""",
urls AS (
  SELECT DISTINCT j->>'$.promoted_object.object_store_url' AS url FROM evalid WHERE feed = 'adset'
)
SELECT url,
       CASE WHEN regexp_full_match(url, 'http://play\.google\.com/store/apps/details\?id=[A-Za-z0-9_.]*') THEN 'play'
            WHEN regexp_full_match(url, 'https://itunes\.apple\.com/app/[A-Za-z0-9_.]*') THEN 'itunes' END AS store,
       CASE WHEN regexp_full_match(url, 'http://play\.google\.com/store/apps/details\?id=[A-Za-z0-9_.]*')
              OR regexp_full_match(url, 'https://itunes\.apple\.com/app/[A-Za-z0-9_.]*')
            THEN regexp_extract(url, '^(?:http://play\.google\.com/store/apps/details\?id=|https://itunes\.apple\.com/app/)([A-Za-z0-9_.]*)$', 1)
       END AS package
FROM urls WHERE url IS NOT NULL
"""

APPLICATIONS_SQL = _WITH + r"""
SELECT application_id, package, count(*) AS ad_sets FROM sync_adsets
WHERE application_id IS NOT NULL OR package IS NOT NULL GROUP BY application_id, package
"""

ENTITY_HIERARCHY_SQL = _WITH + r"""
SELECT a.id AS ad_id, a.adset_id, a.campaign_id, a.account_id,
       s.id IS NOT NULL AS adset_known,
       c.id IS NOT NULL AS campaign_known,
       acc.id IS NOT NULL AS account_known,
       CASE WHEN s.id IS NOT NULL THEN s.campaign_id IS NOT DISTINCT FROM a.campaign_id END AS consistent
FROM sync_ads a
LEFT JOIN sync_adsets s ON a.adset_id = s.id
LEFT JOIN sync_campaigns c ON a.campaign_id = c.id
LEFT JOIN (SELECT id FROM ecur WHERE feed = 'account') acc ON 'act_' || a.account_id = acc.id
"""
