"""Reference SQL (DuckDB) for the change-log and change-topic jobs, used by the tests.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name returns.
"""

VERSIONS = r"""
log AS (SELECT DISTINCT ON (seq) * FROM user_changes ORDER BY seq),
versions AS (
  SELECT 0::BIGINT AS seq, user_id, login, gravatar_id, url, avatar_url FROM src_users
  UNION ALL SELECT seq, user_id, login, gravatar_id, url, avatar_url FROM log
)
"""

APPLY_CHANGE_LOG = "WITH " + VERSIONS + r"""
SELECT user_id, login, gravatar_id, url, avatar_url, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM versions
) WHERE rn = 1
"""

INCREMENTAL_CHANGE_RUNS = r"""
WITH v AS (SELECT DISTINCT seq, user_id, (changed_at AT TIME ZONE 'UTC')::DATE AS day FROM user_changes),
days AS (SELECT day, count(*) AS versions, max(seq) AS top FROM v GROUP BY day),
earlier AS (SELECT *, max(top) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM days),
late AS (SELECT day, count(*) FILTER (seq < before) AS late FROM v JOIN earlier USING (day) GROUP BY day),
per_user AS (SELECT day, user_id, max(seq) AS top FROM v GROUP BY day, user_id),
won AS (
  SELECT *, max(top) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM per_user
),
changed AS (
  SELECT day, count(*) FILTER (before IS NULL OR top > before) AS users_changed,
         count(*) FILTER (before IS NULL AND user_id NOT IN (SELECT user_id FROM src_users)) AS new_users
  FROM won GROUP BY day
)
SELECT day, versions, late, users_changed,
       ((SELECT count(*) FROM src_users) + sum(new_users) OVER (ORDER BY day))::BIGINT AS users_total
FROM earlier JOIN late USING (day) JOIN changed USING (day)
"""

USER_STATE_AS_OF = "WITH " + VERSIONS + r"""
, cut AS (SELECT max(seq) AS s FROM user_changes WHERE changed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00')
SELECT user_id, login, gravatar_id, url, avatar_url, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn
  FROM versions WHERE seq <= coalesce((SELECT s FROM cut), 0)
) WHERE rn = 1
"""

USER_VERSION_HISTORY = r"""
WITH log AS (SELECT DISTINCT ON (seq) * FROM user_changes ORDER BY seq),
v AS (
  SELECT user_id, 0::BIGINT AS seq, NULL::VARCHAR AS op, NULL::TIMESTAMP AS changed_at, login, gravatar_id, url, avatar_url
  FROM src_users
  UNION ALL SELECT user_id, seq, op, changed_at AT TIME ZONE 'UTC', login, gravatar_id, url, avatar_url FROM log
)
SELECT user_id, seq, lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS next_seq,
       lead(seq) OVER (PARTITION BY user_id ORDER BY seq) IS NULL AS is_current,
       op, changed_at, login, gravatar_id, url, avatar_url
FROM v
"""

FIELD_CHANGE_COUNTS = "WITH " + VERSIONS + r"""
, linked AS (
  SELECT *, lead(login) OVER w AS n_login, lead(gravatar_id) OVER w AS n_gravatar_id, lead(url) OVER w AS n_url,
         lead(avatar_url) OVER w AS n_avatar_url, lead(seq) OVER w AS n_seq
  FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY seq)
),
pairs AS (SELECT * FROM linked WHERE n_seq IS NOT NULL),
t AS (
  SELECT count(*) AS transitions,
    count(*) FILTER (WHERE login IS DISTINCT FROM n_login) AS login,
    count(*) FILTER (WHERE gravatar_id IS DISTINCT FROM n_gravatar_id) AS gravatar_id,
    count(*) FILTER (WHERE url IS DISTINCT FROM n_url) AS url,
    count(*) FILTER (WHERE avatar_url IS DISTINCT FROM n_avatar_url) AS avatar_url
  FROM pairs
)
SELECT f.field, t.transitions, f.changes,
  CASE WHEN t.transitions > 0 THEN f.changes / t.transitions END AS share
FROM t, LATERAL (VALUES ('login', t.login), ('gravatar_id', t.gravatar_id), ('url', t.url), ('avatar_url', t.avatar_url)) f(field, changes)
"""

READ_CHANGE_LOG_RANGE = r"""
SELECT DISTINCT ON (seq) seq, op, changed_at AT TIME ZONE 'UTC' AS changed_at, user_id, login, gravatar_id, url, avatar_url
FROM user_changes
WHERE seq > (SELECT min(seq) FROM user_changes) AND seq <= (SELECT max(seq) FROM user_changes)
ORDER BY seq
"""

PUBLISH_CHANGE_LOG = r"""
WITH log AS (SELECT DISTINCT ON (seq) * FROM user_changes ORDER BY seq)
SELECT seq, CAST(user_id AS VARCHAR) AS key,
  json_object('seq', seq, 'op', op,
              'changed_at', strftime(changed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
              'user_id', user_id, 'login', login, 'gravatar_id', gravatar_id, 'url', url,
              'avatar_url', avatar_url)::VARCHAR AS value
FROM log
"""

CHANGE_LOG_REPLAYS = r"""
SELECT seq, min(user_id) AS user_id, count(*) AS copies FROM user_changes GROUP BY seq HAVING count(*) >= 2
"""

LATE_CHANGES = r"""
WITH log AS (SELECT DISTINCT ON (seq) seq, user_id, changed_at AT TIME ZONE 'UTC' AS changed_at FROM user_changes ORDER BY seq),
p AS (
  SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM log
)
SELECT seq, user_id, changed_at, prior_max, epoch_us(prior_max) - epoch_us(changed_at) AS lag_us
FROM p WHERE changed_at < prior_max
"""

HOT_CHANGE_KEYS = r"""
WITH per AS (SELECT user_id, count(DISTINCT seq) AS versions FROM user_changes GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, user_id) AS INTEGER) AS rank, user_id, versions,
       versions / (SELECT count(DISTINCT seq) FROM user_changes)::DOUBLE AS share
FROM per ORDER BY versions DESC, user_id LIMIT 10
"""

SNAPSHOT_DIFF_COUNTS = r"""
WITH j AS (
  SELECT b.user_id AS bid, a.user_id AS aid,
    b.login IS DISTINCT FROM a.login AS dl, b.gravatar_id IS DISTINCT FROM a.gravatar_id AS dg,
    b.url IS DISTINCT FROM a.url AS du, b.avatar_url IS DISTINCT FROM a.avatar_url AS da
  FROM users_before b FULL JOIN src_users a ON a.user_id = b.user_id
)
SELECT count(*) FILTER (WHERE bid IS NULL) AS inserted,
       count(*) FILTER (WHERE aid IS NULL) AS deleted,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND (dl OR dg OR du OR da)) AS updated,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND NOT (dl OR dg OR du OR da)) AS unchanged,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND dl) AS login_changed,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND dg) AS gravatar_id_changed,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND du) AS url_changed,
       count(*) FILTER (WHERE bid IS NOT NULL AND aid IS NOT NULL AND da) AS avatar_url_changed
FROM j
"""

CAPTURE_USER_CHANGES = r"""
SELECT 1::BIGINT AS seq, CASE WHEN b.user_id IS NULL THEN 'I' ELSE 'U' END AS op,
       a.user_id, a.login, a.gravatar_id, a.url, a.avatar_url
FROM src_users a LEFT JOIN users_before b ON b.user_id = a.user_id
WHERE b.user_id IS NULL OR a.login IS DISTINCT FROM b.login OR a.gravatar_id IS DISTINCT FROM b.gravatar_id
   OR a.url IS DISTINCT FROM b.url OR a.avatar_url IS DISTINCT FROM b.avatar_url
"""

COMPACT_CHANGE_BATCHES = r"""
WITH log AS (SELECT DISTINCT ON (seq) seq, user_id, seq >> 20 AS batch FROM user_changes ORDER BY seq),
first_seen AS (
  SELECT user_id, min(batch) AS b FROM log WHERE user_id NOT IN (SELECT user_id FROM src_users) GROUP BY user_id
),
per AS (
  SELECT batch, max(seq) AS upto_seq, count(DISTINCT user_id) AS users_changed FROM log GROUP BY batch
),
ins AS (SELECT b AS batch, count(*) AS inserted FROM first_seen GROUP BY b)
SELECT p.batch, p.upto_seq, p.users_changed, coalesce(i.inserted, 0)::BIGINT AS inserted,
  CAST((SELECT count(*) FROM src_users) + sum(coalesce(i.inserted, 0)) OVER (ORDER BY p.batch) AS BIGINT) AS users_total
FROM per p LEFT JOIN ins i ON i.batch = p.batch
"""

MESSAGES = r"""
m0 AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, key, value, try(decode(value)) AS txt FROM change_messages
),
m1 AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m0),
m2 AS (
  SELECT "partition", "offset", ts, key, value, (txt IS NOT NULL OR value IS NULL) AS utf8,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(j, '$.seq') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.seq' AS BIGINT) END AS seq,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.user_id' AS BIGINT) END AS user_id,
    json_type(j, '$.op') AS t_op, j->>'$.op' AS op,
    json_type(j, '$.login') AS t_login, j->>'$.login' AS login,
    json_type(j, '$.changed_at') AS t_changed,
    CASE WHEN json_type(j, '$.changed_at') = 'VARCHAR'
              AND regexp_full_match(j->>'$.changed_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]00:?00)')
         THEN try_cast(j->>'$.changed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS changed_at,
    j->>'$.gravatar_id' AS gravatar_id, j->>'$.url' AS url, j->>'$.avatar_url' AS avatar_url
  FROM m1
),
msgs AS (
  SELECT *,
    is_obj AND seq IS NOT NULL AND user_id IS NOT NULL AND t_op = 'VARCHAR' AND op IN ('I', 'U') AND t_login = 'VARCHAR'
      AS fields_ok,
    coalesce(t_changed, 'NULL') = 'NULL' OR changed_at IS NOT NULL AS changed_ok
  FROM m2
),
decoded AS (
  SELECT "partition", "offset", ts, key, value, utf8, is_obj, fields_ok AND changed_ok AS usable,
    seq, op, changed_at, user_id, login, gravatar_id, url, avatar_url
  FROM msgs
)
"""

DECODE_CHANGE_MESSAGES = "WITH " + MESSAGES + r"""
SELECT "partition", "offset", usable,
  CASE WHEN usable THEN seq END AS seq, CASE WHEN usable THEN op END AS op,
  CASE WHEN usable THEN changed_at END AS changed_at, CASE WHEN usable THEN user_id END AS user_id,
  CASE WHEN usable THEN login END AS login, CASE WHEN usable THEN gravatar_id END AS gravatar_id,
  CASE WHEN usable THEN url END AS url, CASE WHEN usable THEN avatar_url END AS avatar_url
FROM decoded
"""

STREAM_OVERDUE_CHANGES = "WITH " + MESSAGES + r"""
, log AS (SELECT DISTINCT seq, user_id, changed_at AT TIME ZONE 'UTC' AS changed_at FROM user_changes),
arrived AS (SELECT seq, min(ts) AS arrived_at FROM decoded WHERE usable GROUP BY seq)
SELECT seq, log.user_id, log.changed_at, arrived_at FROM log LEFT JOIN arrived USING (seq)
WHERE arrived_at IS NULL OR arrived_at - log.changed_at > INTERVAL 30 SECONDS
"""

MALFORMED_MESSAGES = "WITH " + MESSAGES + r"""
SELECT "partition", "offset",
  CASE WHEN NOT utf8 THEN 'not_utf8' WHEN NOT is_obj THEN 'not_json' ELSE 'bad_field' END AS reason
FROM decoded WHERE NOT usable
"""

MESSAGE_REPLAYS = r"""
WITH r AS (
  SELECT "partition", "offset",
    first_value("partition") OVER w AS original_partition, first_value("offset") OVER w AS original_offset
  FROM change_messages
  WINDOW w AS (PARTITION BY key, value ORDER BY "partition", "offset")
)
SELECT * FROM r WHERE ("partition", "offset") <> (original_partition, original_offset)
"""

CURRENT_FROM_TOPIC = "WITH " + MESSAGES + r"""
, v AS (
  SELECT 0::BIGINT AS seq, user_id, login, gravatar_id, url, avatar_url FROM src_users
  UNION ALL SELECT seq, user_id, login, gravatar_id, url, avatar_url FROM decoded WHERE usable
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM v) WHERE rn = 1
)
"""

STREAM_LATEST_USER_STATE = CURRENT_FROM_TOPIC + r"""
SELECT user_id, login, gravatar_id, url, avatar_url, seq AS last_seq FROM cur
"""

STREAM_SYNC_USERS = CURRENT_FROM_TOPIC + r"""
SELECT 'user:' || user_id || ':' || field AS key, value FROM (
  SELECT user_id, 'login' AS field, login AS value FROM cur
  UNION ALL SELECT user_id, 'gravatar_url', gravatar_id FROM cur
  UNION ALL SELECT user_id, 'url', url FROM cur
  UNION ALL SELECT user_id, 'avatar_url', avatar_url FROM cur
) WHERE value IS NOT NULL
"""

STREAM_DOCUMENT_SYNC = CURRENT_FROM_TOPIC + r"""
SELECT user_id,
  json_object('user_id', user_id, 'login', login, 'gravatar_url', gravatar_id, 'url', url, 'avatar_url', avatar_url)::VARCHAR AS doc
FROM cur
"""

STREAM_ENRICH_CHANGES = "WITH " + MESSAGES + r"""
SELECT d."partition", d."offset", d.seq, d.user_id, d.login, u.user_id IS NOT NULL AS known_user,
  u.login AS snapshot_login, u.url AS snapshot_url,
  u.user_id IS NOT NULL AND d.login IS DISTINCT FROM u.login AS login_changed
FROM decoded d LEFT JOIN src_users u ON u.user_id = d.user_id
WHERE d.usable
"""

STREAM_CHANGE_LATENCY = "WITH " + MESSAGES + r"""
, l AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '2000-01-01 00:00:00') AS hour,
         (epoch_us(ts) - epoch_us(changed_at)) / 1e6 AS lag
  FROM decoded WHERE usable AND changed_at IS NOT NULL
)
SELECT hour, count(*) AS messages, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s FROM l GROUP BY hour
"""

REPUBLISH_LOST_CHANGES = "WITH " + MESSAGES + r"""
, log AS (
  SELECT DISTINCT seq, op, (changed_at AT TIME ZONE 'UTC')::TIMESTAMP AS changed_at, user_id, login, gravatar_id, url, avatar_url
  FROM user_changes
),
arrived AS (
  SELECT DISTINCT l.seq FROM log l JOIN decoded d ON d.usable AND d.seq = l.seq AND d.op = l.op AND d.changed_at = l.changed_at
    AND d.user_id = l.user_id AND d.login = l.login AND d.gravatar_id IS NOT DISTINCT FROM l.gravatar_id
    AND d.url IS NOT DISTINCT FROM l.url AND d.avatar_url IS NOT DISTINCT FROM l.avatar_url
)
SELECT seq, CASE WHEN seq IN (SELECT seq FROM decoded WHERE usable) THEN 'altered' ELSE 'lost' END AS reason,
  user_id::VARCHAR AS key,
  json_object('seq', seq, 'op', op, 'changed_at', strftime(changed_at, '%Y-%m-%dT%H:%M:%S.%fZ'), 'user_id', user_id,
              'login', login, 'gravatar_id', gravatar_id, 'url', url, 'avatar_url', avatar_url)::VARCHAR AS value
FROM log WHERE seq NOT IN (SELECT seq FROM arrived)
"""
