"""Reference SQL (DuckDB) for the jobs over the users table's whole life, used by the tests."""

from syncwright.plans.changelog_sql import MESSAGES
from syncwright.plans.replicas_sql import DOCS, KV

SYNC_END_TO_END = r"""
WITH changed AS (
  SELECT count(*) AS n FROM src_users s LEFT JOIN users_before b USING (user_id)
  WHERE b.user_id IS NULL
    OR (s.login, s.gravatar_id, s.url, s.avatar_url) IS DISTINCT FROM (b.login, b.gravatar_id, b.url, b.avatar_url)
),
gone AS (SELECT count(*) AS n FROM users_before WHERE user_id NOT IN (SELECT user_id FROM src_users))
SELECT target, (SELECT count(*) FROM users_before) AS copied, changed.n AS changes, (SELECT count(*) FROM src_users) AS source_rows,
       (SELECT count(*) FROM src_users) + gone.n AS target_rows, 0::BIGINT AS missing, gone.n AS extra, 0::BIGINT AS duplicated,
       0::BIGINT AS mismatched
FROM changed, gone, (VALUES ('documents'), ('kv')) t(target)
"""

RESTORE_USERS_TABLE = (
    "WITH " + MESSAGES + "," + DOCS.replace("doc_users", "replica_docs") + "," + KV.replace("kv_strings", "replica_strings") + r"""
, topic AS (
  SELECT DISTINCT ON (user_id) user_id, login, gravatar_id, url, avatar_url FROM decoded WHERE usable
  ORDER BY user_id, seq DESC, "partition", "offset"
),
documents AS (SELECT DISTINCT ON (user_id) user_id, login, gravatar_id, url, avatar_url FROM valid_docs ORDER BY user_id, oid),
pairs AS (
  SELECT user_id, max(value) FILTER (field = 'login') AS login, max(value) FILTER (field = 'gravatar_url') AS gravatar_id,
         max(value) FILTER (field = 'url') AS url, max(value) FILTER (field = 'avatar_url') AS avatar_url
  FROM kvk WHERE key = 'user:' || user_id || ':' || field GROUP BY user_id
)
SELECT DISTINCT ON (user_id) user_id, login, gravatar_id, url, avatar_url, origin FROM (
  SELECT *, 'topic' AS origin, 1 AS rank FROM topic UNION ALL SELECT *, 'documents', 2 FROM documents
  UNION ALL SELECT *, 'kv', 3 FROM pairs WHERE login IS NOT NULL
) ORDER BY user_id, rank
"""
)
