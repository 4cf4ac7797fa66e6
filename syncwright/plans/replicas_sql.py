"""Reference SQL (DuckDB) for the replica jobs, used by the tests.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name returns.
"""

# Documents parsed: JSON object check, typed user id (integers within 64 bits
# only), field text (strings as such, other values as JSON text) and kinds.
DOCS = r"""
docs_raw AS (SELECT oid, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM doc_users),
docs AS (
  SELECT oid, j,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(j->>'$.user_id' AS BIGINT) END AS user_id,
    json_type(j, '$.login') AS t_login,
    json_type(j, '$.gravatar_url') AS t_gravatar,
    json_type(j, '$.url') AS t_url,
    json_type(j, '$.avatar_url') AS t_avatar,
    CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.login' END AS login,
    CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.gravatar_url' END AS gravatar_id,
    CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.url' END AS url,
    CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.avatar_url' END AS avatar_url
  FROM docs_raw
),
valid_docs AS (
  SELECT * FROM docs
  WHERE is_obj AND user_id IS NOT NULL AND t_login = 'VARCHAR'
    AND coalesce(t_gravatar, 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(t_url, 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(t_avatar, 'NULL') IN ('VARCHAR', 'NULL')
)
"""

# Key-value field keys of users and members of the user index set.
KV = r"""
kvk AS (
  SELECT key, value,
    try_cast(regexp_extract(key, '^user:(-?[0-9]+):(login|gravatar_url|url|avatar_url)$', 1) AS BIGINT) AS user_id,
    regexp_extract(key, '^user:(-?[0-9]+):(login|gravatar_url|url|avatar_url)$', 2) AS field
  FROM kv_strings WHERE regexp_full_match(key, 'user:(-?[0-9]+):(login|gravatar_url|url|avatar_url)')
),
kv_ids AS (SELECT user_id FROM kvk WHERE user_id IS NOT NULL),
mem AS (
  SELECT try_cast(regexp_extract(member, '^user:(-?[0-9]+)$', 1) AS BIGINT) AS user_id
  FROM kv_members WHERE set_key = 'user_id' AND regexp_full_match(member, 'user:-?[0-9]+')
)
"""

PAIRS = r"""
pairs AS (
  SELECT 'user:' || user_id || ':' || field AS key, value, user_id, field FROM (
    SELECT user_id, 'login' AS field, login AS value FROM src_users
    UNION ALL SELECT user_id, 'gravatar_url', gravatar_id FROM src_users
    UNION ALL SELECT user_id, 'url', url FROM src_users
    UNION ALL SELECT user_id, 'avatar_url', avatar_url FROM src_users
  ) WHERE value IS NOT NULL
)
"""

SCAN_SOURCE_USERS = "SELECT user_id, login, gravatar_id, url, avatar_url FROM src_users"

USERS_TO_KV_PAIRS = "WITH " + PAIRS + "SELECT key, value FROM pairs"

USERS_TO_SET_MEMBERS = "SELECT DISTINCT 'user_id' AS set_key, 'user:' || user_id AS member FROM src_users"

KV_TO_USER_ROWS = "WITH " + KV + r"""
, ids AS (SELECT user_id FROM kv_ids UNION SELECT user_id FROM mem WHERE user_id IS NOT NULL)
SELECT i.user_id,
  max(CASE WHEN k.field = 'login' THEN k.value END) AS login,
  max(CASE WHEN k.field = 'gravatar_url' THEN k.value END) AS gravatar_id,
  max(CASE WHEN k.field = 'url' THEN k.value END) AS url,
  max(CASE WHEN k.field = 'avatar_url' THEN k.value END) AS avatar_url,
  i.user_id IN (SELECT user_id FROM mem WHERE user_id IS NOT NULL) AS in_set
FROM ids i LEFT JOIN kvk k ON k.user_id = i.user_id
GROUP BY i.user_id
"""

DOCS_TO_USER_ROWS = "WITH " + DOCS + r"""
SELECT oid, user_id, login, gravatar_id, url, avatar_url,
  list_sort(list_filter(json_keys(j), lambda x: x NOT IN ('user_id', 'login', 'gravatar_url', 'url', 'avatar_url', '_id'))) AS extra_fields
FROM valid_docs
"""

KV_LOOKUP_CHECK = "WITH " + PAIRS + r"""
SELECT p.key, p.value AS expected, s.value AS actual,
  CASE WHEN s.value IS NULL THEN 'missing' WHEN s.value = p.value THEN 'ok' ELSE 'different' END AS status
FROM pairs p LEFT JOIN kv_strings s ON s.key = p.key
"""

KV_FIELD_STATUS_COUNTS = "WITH " + PAIRS + r"""
, l AS (
  SELECT p.field, CASE WHEN s.value IS NULL THEN 'missing' WHEN s.value = p.value THEN 'ok' ELSE 'different' END AS status
  FROM pairs p LEFT JOIN kv_strings s ON s.key = p.key
)
SELECT field, count(*) AS expected, count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'missing') AS missing, count(*) FILTER (WHERE status = 'different') AS different
FROM l GROUP BY field
"""

SET_MEMBERSHIP_CHECK = r"""
SELECT 'user:' || u.user_id AS member,
  EXISTS (SELECT 1 FROM kv_members m WHERE m.set_key = 'user_id' AND m.member = 'user:' || u.user_id) AS present
FROM src_users u
"""

STALE_KV_KEYS = "WITH " + KV + r"""
SELECT k.key, k.user_id,
  CASE WHEN u.user_id IS NULL THEN 'unknown_user' ELSE 'null_field' END AS reason
FROM kvk k LEFT JOIN src_users u ON u.user_id = k.user_id
WHERE k.user_id IS NOT NULL AND (u.user_id IS NULL
   OR (k.field = 'login' AND u.login IS NULL) OR (k.field = 'gravatar_url' AND u.gravatar_id IS NULL)
   OR (k.field = 'url' AND u.url IS NULL) OR (k.field = 'avatar_url' AND u.avatar_url IS NULL))
"""

ORPHAN_SET_MEMBERS = "WITH " + KV + r"""
, a AS (SELECT DISTINCT user_id FROM kv_ids), b AS (SELECT DISTINCT user_id FROM mem WHERE user_id IS NOT NULL)
SELECT coalesce(a.user_id, b.user_id) AS user_id,
  CASE WHEN a.user_id IS NULL THEN 'member_without_keys' ELSE 'keys_without_member' END AS kind
FROM a FULL JOIN b ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
"""

KV_SIZE_BY_FIELD = r"""
SELECT CASE WHEN regexp_full_match(key, '(?s)user:[0-9]+:.*') THEN 'user.' || regexp_extract(key, '(?s)^user:[0-9]+:(.*)$', 1)
            ELSE split_part(key, ':', 1) END AS key_group,
  count(*) AS keys, sum(strlen(key))::BIGINT AS key_bytes, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM kv_strings GROUP BY 1
"""

MISSING_USER_RECORDS = "WITH " + DOCS + ", " + KV + r"""
, s AS (SELECT DISTINCT user_id FROM src_users),
d AS (SELECT DISTINCT user_id FROM docs WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM kv_ids UNION ALL SELECT user_id FROM mem) WHERE user_id IS NOT NULL)
SELECT 'documents' AS target, coalesce(s.user_id, d.user_id) AS user_id,
       CASE WHEN d.user_id IS NULL THEN 'missing' ELSE 'extra' END AS kind
FROM s FULL JOIN d ON s.user_id = d.user_id WHERE s.user_id IS NULL OR d.user_id IS NULL
UNION ALL
SELECT 'kv', coalesce(s.user_id, v.user_id), CASE WHEN v.user_id IS NULL THEN 'missing' ELSE 'extra' END
FROM s FULL JOIN v ON s.user_id = v.user_id WHERE s.user_id IS NULL OR v.user_id IS NULL
"""

MISMATCHED_USER_FIELDS = "WITH " + DOCS + ", " + KV + r"""
, kvrows AS (
  SELECT user_id,
    max(CASE WHEN field = 'login' THEN value END) AS login,
    max(CASE WHEN field = 'gravatar_url' THEN value END) AS gravatar_id,
    max(CASE WHEN field = 'url' THEN value END) AS url,
    max(CASE WHEN field = 'avatar_url' THEN value END) AS avatar_url
  FROM kvk WHERE user_id IS NOT NULL GROUP BY user_id
),
t AS (
  SELECT 'documents' AS target, user_id, login, gravatar_id, url, avatar_url FROM docs WHERE user_id IS NOT NULL
  UNION ALL SELECT 'kv', user_id, login, gravatar_id, url, avatar_url FROM kvrows
),
cmp AS (
  SELECT t.target, t.user_id, f.field, f.sv AS source_value, f.tv AS target_value
  FROM t JOIN src_users s ON s.user_id = t.user_id,
  LATERAL (VALUES ('login', s.login, t.login), ('gravatar_id', s.gravatar_id, t.gravatar_id),
                  ('url', s.url, t.url), ('avatar_url', s.avatar_url, t.avatar_url)) f(field, sv, tv)
)
SELECT DISTINCT target, user_id, field, source_value, target_value FROM cmp
WHERE source_value IS DISTINCT FROM target_value
"""

COUNT_RECONCILE = "WITH " + KV + r"""
, c AS (
  SELECT 'relational' AS target, (SELECT count(*) FROM src_users) AS records
  UNION ALL SELECT 'documents', (SELECT count(*) FROM doc_users)
  UNION ALL SELECT 'kv', (SELECT count(DISTINCT user_id) FROM kv_ids)
)
SELECT target, records, records - (SELECT count(*) FROM src_users) AS difference FROM c
"""

VALIDATE_REPLICAS = "WITH " + DOCS + ", " + KV + r"""
, s AS (SELECT user_id, login, gravatar_id, url, avatar_url FROM src_users),
dper AS (
  SELECT v.user_id, count(*) AS copies,
    bool_or(s.user_id IS NOT NULL AND (v.login IS DISTINCT FROM s.login OR v.gravatar_id IS DISTINCT FROM s.gravatar_id
            OR v.url IS DISTINCT FROM s.url OR v.avatar_url IS DISTINCT FROM s.avatar_url)) AS differs,
    bool_or(s.user_id IS NOT NULL) AS in_src
  FROM valid_docs v LEFT JOIN s ON s.user_id = v.user_id GROUP BY v.user_id
),
kvrows AS (
  SELECT user_id,
    max(CASE WHEN field = 'login' THEN value END) AS login,
    max(CASE WHEN field = 'gravatar_url' THEN value END) AS gravatar_id,
    max(CASE WHEN field = 'url' THEN value END) AS url,
    max(CASE WHEN field = 'avatar_url' THEN value END) AS avatar_url
  FROM (SELECT user_id, field, value FROM kvk WHERE user_id IS NOT NULL
        UNION ALL SELECT user_id, NULL, NULL FROM mem WHERE user_id IS NOT NULL)
  GROUP BY user_id
),
vper AS (
  SELECT k.user_id, s.user_id IS NOT NULL AS in_src,
    s.user_id IS NOT NULL AND (k.login IS DISTINCT FROM s.login OR k.gravatar_id IS DISTINCT FROM s.gravatar_id
      OR k.url IS DISTINCT FROM s.url OR k.avatar_url IS DISTINCT FROM s.avatar_url) AS differs
  FROM kvrows k LEFT JOIN s ON s.user_id = k.user_id
),
r AS (
  SELECT 'documents' AS target,
    (SELECT count(*) FROM s) AS source_rows,
    (SELECT count(*) FROM dper) AS target_rows,
    (SELECT count(*) FROM s WHERE user_id NOT IN (SELECT user_id FROM dper)) AS missing,
    (SELECT count(*) FROM dper WHERE NOT in_src) AS extra,
    (SELECT count(*) FROM dper WHERE copies >= 2) AS duplicated,
    (SELECT count(*) FROM dper WHERE differs) AS mismatched,
    (SELECT count(*) FROM docs) - (SELECT count(*) FROM valid_docs) AS invalid
  UNION ALL
  SELECT 'kv', (SELECT count(*) FROM s), (SELECT count(*) FROM vper),
    (SELECT count(*) FROM s WHERE user_id NOT IN (SELECT user_id FROM vper)),
    (SELECT count(*) FROM vper WHERE NOT in_src), 0, (SELECT count(*) FROM vper WHERE differs), 0
)
SELECT *, missing = 0 AND extra = 0 AND duplicated = 0 AND mismatched = 0 AND invalid = 0 AS in_sync FROM r
"""

BUCKETED_DIFF_SUMMARY = "WITH " + DOCS + r"""
, t AS (
  SELECT ((user_id % 64) + 64) % 64 AS bucket, user_id, login, gravatar_id, url, avatar_url, 1 AS s, 0 AS d FROM src_users
  UNION ALL
  SELECT ((user_id % 64) + 64) % 64, user_id, login, gravatar_id, url, avatar_url, 0, 1 FROM docs WHERE user_id IS NOT NULL
),
g AS (SELECT bucket, user_id, login, gravatar_id, url, avatar_url, sum(s) AS s, sum(d) AS d FROM t GROUP BY ALL),
b AS (SELECT bucket, sum(s) AS source_rows, sum(d) AS target_rows, bool_and(s = d) AS equal FROM g GROUP BY bucket)
SELECT CAST(r.range AS INTEGER) AS bucket, coalesce(b.source_rows, 0)::BIGINT AS source_rows,
       coalesce(b.target_rows, 0)::BIGINT AS target_rows, coalesce(b.equal, true) AS equal
FROM range(64) r LEFT JOIN b ON b.bucket = r.range
"""

DUPLICATE_USER_KEYS = "WITH " + DOCS + r"""
SELECT user_id, count(*) AS copies, list_sort(list(oid)) AS oids
FROM docs WHERE is_obj AND user_id IS NOT NULL AND t_login = 'VARCHAR'
GROUP BY user_id HAVING count(*) >= 2
"""

CHECK_USER_DOCUMENTS = "WITH " + DOCS + r"""
, r AS (
  SELECT oid,
    CASE WHEN NOT is_obj THEN ['not_object'] ELSE list_filter([
      CASE WHEN json_type(j, '$.user_id') IS NULL THEN 'missing_user_id' END,
      CASE WHEN json_type(j, '$.user_id') IS NOT NULL AND user_id IS NULL THEN 'bad_user_id' END,
      CASE WHEN t_login IS NULL THEN 'missing_login' END,
      CASE WHEN t_login IS NOT NULL AND t_login <> 'VARCHAR' THEN 'bad_login' END,
      CASE WHEN t_gravatar NOT IN ('VARCHAR', 'NULL') THEN 'bad_gravatar_url' END,
      CASE WHEN t_url NOT IN ('VARCHAR', 'NULL') THEN 'bad_url' END,
      CASE WHEN t_avatar NOT IN ('VARCHAR', 'NULL') THEN 'bad_avatar_url' END], lambda x: x IS NOT NULL) END AS reasons
  FROM docs
)
SELECT oid, len(reasons) = 0 AS valid, reasons FROM r
"""

DOC_FIELD_TYPE_PROFILE = "WITH " + DOCS + r"""
, m AS (
  SELECT d.oid, e.key AS field,
    CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
         WHEN e.type = 'DOUBLE' AND regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'integer'
         WHEN e.type = 'DOUBLE' THEN 'fraction'
         WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type = 'BOOLEAN' THEN 'boolean'
         WHEN e.type = 'NULL' THEN 'null' WHEN e.type = 'OBJECT' THEN 'object' ELSE 'array' END AS kind
  FROM docs d, json_each(d.j) e WHERE d.is_obj
)
SELECT field, kind, count(DISTINCT oid) AS docs FROM m GROUP BY field, kind
"""

DOC_UPSERT_DELTA = "WITH " + DOCS + r"""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY oid) AS rn FROM valid_docs),
kept AS (SELECT * FROM ranked WHERE rn = 1),
s AS (
  SELECT user_id, login, gravatar_id, url, avatar_url,
    json_object('user_id', user_id, 'login', login, 'gravatar_url', gravatar_id, 'url', url, 'avatar_url', avatar_url)::VARCHAR AS doc
  FROM src_users
)
SELECT 'insert' AS op, NULL AS oid, s.user_id, s.doc FROM s WHERE s.user_id NOT IN (SELECT user_id FROM kept)
UNION ALL
SELECT 'replace', k.oid, s.user_id, s.doc FROM s JOIN kept k ON k.user_id = s.user_id
WHERE k.login IS DISTINCT FROM s.login OR k.gravatar_id IS DISTINCT FROM s.gravatar_id
   OR k.url IS DISTINCT FROM s.url OR k.avatar_url IS DISTINCT FROM s.avatar_url
UNION ALL
SELECT 'delete', d.oid, NULL::BIGINT, NULL FROM docs d
WHERE d.oid NOT IN (SELECT oid FROM valid_docs)
UNION ALL
SELECT 'delete', r.oid, r.user_id, NULL FROM ranked r
WHERE r.rn > 1 OR r.user_id NOT IN (SELECT user_id FROM src_users)
"""

KV_REFRESH_DELTA = "WITH " + PAIRS + ", " + KV + r"""
, kv_ops AS (
  SELECT 'set' AS op, p.key, p.value FROM pairs p LEFT JOIN kvk k ON k.key = p.key
  WHERE k.key IS NULL OR k.value IS DISTINCT FROM p.value
  UNION ALL
  SELECT 'del', k.key, NULL FROM kvk k WHERE k.key NOT IN (SELECT key FROM pairs)
),
want AS (SELECT DISTINCT 'user:' || user_id AS member FROM src_users),
have AS (SELECT DISTINCT member FROM kv_members WHERE set_key = 'user_id')
SELECT * FROM kv_ops
UNION ALL SELECT 'sadd', 'user_id', member FROM want WHERE member NOT IN (SELECT member FROM have)
UNION ALL SELECT 'srem', 'user_id', member FROM have WHERE member NOT IN (SELECT member FROM want)
"""

BULK_SYNC_USERS = r"""
SELECT target, n AS source_rows, n AS target_rows, 0::BIGINT AS missing, 0::BIGINT AS extra, 0::BIGINT AS duplicated,
       0::BIGINT AS mismatched, true AS in_sync
FROM (SELECT count(*) AS n FROM src_users), (VALUES ('documents'), ('kv')) t(target)
"""

BULK_SYNC_REPOSITORIES = BULK_SYNC_USERS.replace("src_users", "src_repositories")

BOOTSTRAP_TABLES = r"""
SELECT 'users' AS table_name, true AS created, (SELECT count(*) FROM src_users) AS row_count
UNION ALL SELECT 'repositories', true, (SELECT count(*) FROM src_repositories)
"""

USERS_TO_DOCUMENTS = r"""
SELECT user_id,
  json_object('user_id', user_id, 'login', login, 'gravatar_url', gravatar_id, 'url', url, 'avatar_url', avatar_url)::VARCHAR AS doc
FROM src_users
"""

REPO_KV_LOOKUP_CHECK = r"""
SELECT 'repo:' || r.repo_id || ':name' AS key, r.name AS expected, s.value AS actual,
  CASE WHEN s.value IS NULL THEN 'missing' WHEN s.value = r.name THEN 'ok' ELSE 'different' END AS status
FROM src_repositories r LEFT JOIN kv_strings s ON s.key = 'repo:' || r.repo_id || ':name'
WHERE r.name IS NOT NULL
"""

VALIDATE_REPOSITORIES_KV = r"""
WITH k AS (
  SELECT try_cast(regexp_extract(key, '^repo:([0-9]+):name$', 1) AS BIGINT) AS repo_id, key, value
  FROM replica_strings WHERE regexp_full_match(key, 'repo:[0-9]+:name')
), m AS (
  SELECT DISTINCT try_cast(regexp_extract(member, '^repo:([0-9]+)$', 1) AS BIGINT) AS repo_id
  FROM replica_members WHERE set_key = 'repo_id' AND regexp_full_match(member, 'repo:[0-9]+')
), present AS (SELECT repo_id FROM k WHERE repo_id IS NOT NULL UNION SELECT repo_id FROM m WHERE repo_id IS NOT NULL),
c AS (
  SELECT (SELECT count(*) FROM src_repositories) AS source_rows,
    (SELECT count(*) FROM present) AS target_rows,
    (SELECT count(*) FROM src_repositories WHERE repo_id NOT IN (FROM present)) AS missing,
    (SELECT count(*) FROM present WHERE repo_id NOT IN (SELECT repo_id FROM src_repositories)) AS extra,
    (SELECT count(*) FROM (SELECT repo_id FROM k WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(DISTINCT key) > 1)) AS duplicated,
    (SELECT count(DISTINCT s.repo_id) FROM src_repositories s JOIN present USING (repo_id) LEFT JOIN k USING (repo_id)
      WHERE k.value IS DISTINCT FROM s.name) AS mismatched,
    (SELECT count(*) FROM present WHERE repo_id NOT IN (SELECT repo_id FROM m WHERE repo_id IS NOT NULL)) AS unlisted
)
SELECT *, missing + extra + duplicated + mismatched + unlisted = 0 AS in_sync FROM c
"""

REPLICA_DRIFT_BY_DAY = (
    "WITH " + DOCS.replace("doc_users", "replica_docs") + "," + KV.replace("kv_strings", "replica_strings") + r"""
, held AS (
  SELECT 'documents' AS target, user_id, login, gravatar_id, url, avatar_url FROM valid_docs
  UNION ALL
  SELECT 'kv', user_id, max(value) FILTER (WHERE field = 'login'), max(value) FILTER (WHERE field = 'gravatar_url'),
    max(value) FILTER (WHERE field = 'url'), max(value) FILTER (WHERE field = 'avatar_url')
  FROM kvk WHERE user_id IS NOT NULL GROUP BY user_id
), versions AS (
  SELECT 0 AS seq, user_id, login, gravatar_id, url, avatar_url FROM src_users
  UNION ALL SELECT seq, user_id, login, gravatar_id, url, avatar_url FROM user_changes
), matched AS (
  SELECT h.target, h.user_id, max(v.seq) AS version
  FROM held h LEFT JOIN versions v ON v.user_id = h.user_id AND v.login IS NOT DISTINCT FROM h.login
    AND v.gravatar_id IS NOT DISTINCT FROM h.gravatar_id AND v.url IS NOT DISTINCT FROM h.url
    AND v.avatar_url IS NOT DISTINCT FROM h.avatar_url
  GROUP BY ALL
), days AS (
  SELECT user_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, max(seq) AS seq FROM user_changes GROUP BY ALL
)
SELECT t.target, d.day, count(*) AS changed, count(*) FILTER (WHERE m.version < d.seq) AS behind,
  count(*) FILTER (WHERE m.user_id IS NULL) AS absent,
  count(*) FILTER (WHERE m.user_id IS NOT NULL AND m.version IS NULL) AS unknown
FROM days d CROSS JOIN (VALUES ('documents'), ('kv')) t(target)
LEFT JOIN matched m ON m.user_id = d.user_id AND m.target = t.target
GROUP BY ALL
"""
)

REPAIR_REPLICAS = f"""
WITH d AS ({DOC_UPSERT_DELTA}), k AS ({KV_REFRESH_DELTA}),
n AS (SELECT 'documents' AS target, op, count(*) AS writes FROM d GROUP BY op UNION ALL SELECT 'kv', op, count(*) FROM k GROUP BY op)
SELECT o.target, o.op, coalesce(n.writes, 0) AS writes, 0::BIGINT AS remaining
FROM (VALUES ('documents', 'insert'), ('documents', 'replace'), ('documents', 'delete'), ('kv', 'set'), ('kv', 'del'),
             ('kv', 'sadd'), ('kv', 'srem')) o(target, op)
LEFT JOIN n ON n.target = o.target AND n.op = o.op
"""

REMOTE_REPLICA_DIFF = "WITH " + DOCS + r"""
SELECT coalesce(s.user_id, d.user_id) AS user_id,
       CASE WHEN d.user_id IS NULL THEN 'missing' WHEN s.user_id IS NULL THEN 'extra' ELSE 'different' END AS kind
FROM src_users s FULL JOIN valid_docs d USING (user_id)
GROUP BY s.user_id, d.user_id
HAVING s.user_id IS NULL OR d.user_id IS NULL
  OR bool_or((s.login, s.gravatar_id, s.url, s.avatar_url) IS DISTINCT FROM (d.login, d.gravatar_id, d.url, d.avatar_url))
"""

LOOKALIKE_USERS = r"""
WITH u AS (
  SELECT user_id, login, translate(trim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form FROM src_users
)
SELECT a.user_id, any_value(a.login) AS login, count(*) AS lookalikes, min(b.user_id) AS first_lookalike
FROM u a JOIN u b ON a.user_id <> b.user_id AND a.form <> '' AND b.form <> '' AND abs(length(a.form) - length(b.form)) <= 1
WHERE a.form = b.form
  OR length(a.form) = length(b.form) AND len(list_filter(range(1, length(a.form) + 1), lambda i: a.form[i] <> b.form[i])) = 1
  OR length(a.form) = length(b.form) + 1 AND list_contains(list_transform(range(1, length(a.form) + 1), lambda i: left(a.form, i - 1) || substr(a.form, i + 1)), b.form)
  OR length(b.form) = length(a.form) + 1 AND list_contains(list_transform(range(1, length(b.form) + 1), lambda i: left(b.form, i - 1) || substr(b.form, i + 1)), a.form)
GROUP BY a.user_id
"""
