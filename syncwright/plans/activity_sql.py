"""Reference SQL (DuckDB) for the activity-event jobs, used by the tests.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name returns. The shared prefix parses
every raw line after escaping raw LF, CR and TAB; ``json_valid`` rejects text
after the value and a byte-order mark, as the jobs do.
"""

EVENT_LINES = r"""
esc AS (
  SELECT file_name, line_no,
         replace(replace(replace(line, chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS l
  FROM raw_events
),
parsed AS (
  SELECT file_name, line_no, l, CASE WHEN json_valid(l) THEN l::JSON END AS j FROM esc
),
lines AS (
  SELECT file_name, line_no, l, j,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
             AND regexp_full_match(j->>'$.id', '[0-9]+') AND try_cast(j->>'$.id' AS BIGINT) IS NOT NULL, false) AS id_ok,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR', false) AS type_ok,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' THEN try_cast(j->>'$.id' AS BIGINT) END AS event_id,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' THEN try_cast(j->>'$.id' AS DECIMAL(38,0)) END AS event_num,
    CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.type' END AS type,
    CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.actor.id' AS BIGINT) END AS actor_id,
    CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.repo.id' AS BIGINT) END AS repo_id,
    CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.org.id' AS BIGINT) END AS org_id,
    CASE WHEN json_type(j, '$.public') = 'BOOLEAN' THEN (j->>'$.public')::BOOLEAN END AS public,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
              AND regexp_full_match(j->>'$.created_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]00:?00)')
         THEN try_cast(j->>'$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    j->>'$.actor.login' AS actor_login,
    j->>'$.actor.gravatar_id' AS actor_gravatar_id,
    j->>'$.actor.url' AS actor_url,
    j->>'$.actor.avatar_url' AS actor_avatar_url,
    j->>'$.repo.name' AS repo_name,
    j->>'$.repo.url' AS repo_url,
    json_extract(j, '$.payload') AS payload
  FROM parsed
),
valid AS (
  SELECT * FROM lines
  WHERE id_ok AND type_ok AND actor_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
),
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) AS rn FROM valid
  ) WHERE rn = 1
)
"""

INGEST_RAW_EVENTS = "WITH " + EVENT_LINES + """
SELECT event_id, type, actor_id, actor_login, repo_id, repo_name, org_id, public, created_at, payload::VARCHAR AS payload
FROM events
"""

EXTRACT_USERS_FROM_EVENTS = "WITH " + EVENT_LINES + """
SELECT user_id, login, gravatar_id, url, avatar_url, last_event_at FROM (
  SELECT actor_id AS user_id, actor_login AS login, actor_gravatar_id AS gravatar_id, actor_url AS url,
         actor_avatar_url AS avatar_url, created_at AS last_event_at,
         row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC, event_num DESC NULLS LAST,
                            file_name DESC, line_no DESC) AS rn
  FROM lines WHERE is_obj AND actor_id IS NOT NULL AND created_at IS NOT NULL
) WHERE rn = 1
"""

EXTRACT_REPOSITORIES_FROM_EVENTS = "WITH " + EVENT_LINES + """
SELECT repo_id, name, url, last_event_at FROM (
  SELECT repo_id, repo_name AS name, repo_url AS url, created_at AS last_event_at,
         row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, event_num DESC NULLS LAST,
                            file_name DESC, line_no DESC) AS rn
  FROM lines WHERE is_obj AND repo_id IS NOT NULL AND created_at IS NOT NULL
) WHERE rn = 1
"""

UPSERT_USERS_FROM_EVENTS = "WITH " + EVENT_LINES + """
, latest AS (
  SELECT actor_id AS user_id, actor_login AS login, actor_gravatar_id AS gravatar_id, actor_url AS url,
         actor_avatar_url AS avatar_url
  FROM (
    SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC, event_num DESC NULLS LAST,
                                 file_name DESC, line_no DESC) AS rn
    FROM valid
  ) WHERE rn = 1
),
incoming AS (SELECT * FROM latest WHERE login IS NOT NULL)
SELECT user_id, login, gravatar_id, url, avatar_url, true AS from_events FROM incoming
UNION ALL
SELECT user_id, login, gravatar_id, url, avatar_url, false FROM src_users
WHERE user_id NOT IN (SELECT user_id FROM incoming)
"""

ACTOR_LOGIN_DRIFT = "WITH " + EVENT_LINES + """
SELECT e.actor_id AS user_id, u.login AS table_login, e.actor_login AS event_login,
       count(*) AS events, max(e.created_at) AS last_seen
FROM events e JOIN src_users u ON u.user_id = e.actor_id
WHERE e.actor_login IS DISTINCT FROM u.login
GROUP BY 1, 2, 3
"""

NEW_USERS_FROM_EVENTS = "WITH " + EVENT_LINES + """
SELECT actor_id AS user_id, arg_max(actor_login, (created_at, event_num)) AS login,
       min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS events
FROM events WHERE actor_id NOT IN (SELECT user_id FROM src_users)
GROUP BY actor_id
"""

EVENTS_ENRICHED_WITH_USERS = "WITH " + EVENT_LINES + """
SELECT e.event_id, e.type, e.created_at, e.actor_id, u.user_id IS NOT NULL AS matched,
       u.login AS user_login, u.avatar_url AS user_avatar_url
FROM events e LEFT JOIN src_users u ON u.user_id = e.actor_id
"""

DAILY_ACTIVE_USERS = "WITH " + EVENT_LINES + """
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT actor_id) AS active_users, count(*) AS events
FROM events GROUP BY 1
"""

ROLLING_ACTIVE_USERS = "WITH " + EVENT_LINES + """
, seen AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, actor_id FROM events),
calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM seen), (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT c.day, days::INTEGER AS days, count(DISTINCT actor_id) AS active_users
FROM calendar c CROSS JOIN (VALUES (7), (30)) p(days)
LEFT JOIN seen s ON s.day <= c.day AND s.day > c.day - days::INTEGER
GROUP BY c.day, days
"""

REPO_DAILY_EVENT_COUNTS = "WITH " + EVENT_LINES + """
SELECT repo_id, CAST(created_at AS DATE) AS day, type, count(*) AS events
FROM events GROUP BY 1, 2, 3
"""

TOP_ACTORS = "WITH " + EVENT_LINES + """
, per AS (SELECT actor_id, count(*) AS events FROM events GROUP BY actor_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, actor_id) AS INTEGER) AS rank, actor_id, events,
       events / (SELECT count(*) FROM events)::DOUBLE AS share
FROM per ORDER BY events DESC, actor_id LIMIT 20
"""

LATE_EVENTS = "WITH " + EVENT_LINES + """
, f AS (
  SELECT event_id, file_name, created_at,
         try_cast(regexp_extract(file_name, 'events/(\\d{4}-\\d{2}-\\d{2}T\\d{2})', 1) || ':00:00' AS TIMESTAMP) AS file_hour
  FROM events
)
SELECT event_id, file_name, created_at, file_hour, epoch_us(file_hour) - epoch_us(created_at) AS lag_us
FROM f WHERE created_at < file_hour
"""

EVENT_DUPLICATES = "WITH " + EVENT_LINES + """
SELECT event_id, count(*) AS copies, arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line
FROM lines WHERE id_ok GROUP BY event_id HAVING count(*) >= 2
"""

ESCAPE_CONTROL_CHARS = r"""
SELECT file_name, line_no, replace(replace(replace(line, chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS escaped
FROM raw_events
"""

APPROX_DISTINCT_ACTORS_PER_DAY = "WITH " + EVENT_LINES + """
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT actor_id)::DOUBLE AS actors_estimate
FROM lines WHERE is_obj AND actor_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
"""

ACTIVE_USERS_MISSING_FROM_REPLICAS = "WITH " + EVENT_LINES + r"""
, docs_raw AS (SELECT oid, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM doc_users),
doc_ids AS (
  SELECT DISTINCT try_cast(j->>'$.user_id' AS BIGINT) AS user_id FROM docs_raw
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(j->>'$.user_id' AS BIGINT) IS NOT NULL
),
kv_ids AS (
  SELECT DISTINCT user_id FROM (
    SELECT try_cast(regexp_extract(key, '^user:(-?[0-9]+):(login|gravatar_url|url|avatar_url)$', 1) AS BIGINT) AS user_id
    FROM kv_strings WHERE regexp_full_match(key, 'user:(-?[0-9]+):(login|gravatar_url|url|avatar_url)')
    UNION ALL
    SELECT try_cast(regexp_extract(member, '^user:(-?[0-9]+)$', 1) AS BIGINT)
    FROM kv_members WHERE set_key = 'user_id' AND regexp_full_match(member, 'user:-?[0-9]+')
  ) WHERE user_id IS NOT NULL
),
activity AS (SELECT actor_id AS user_id, count(*) AS events, max(created_at) AS last_seen FROM events GROUP BY actor_id),
lacking AS (
  SELECT user_id, list_sort(list_filter([
      CASE WHEN user_id NOT IN (SELECT user_id FROM doc_ids) THEN 'documents' END,
      CASE WHEN user_id NOT IN (SELECT user_id FROM kv_ids) THEN 'kv' END], lambda x: x IS NOT NULL)) AS missing_in
  FROM src_users
)
SELECT a.user_id, a.events, a.last_seen, l.missing_in
FROM activity a JOIN lacking l ON l.user_id = a.user_id
WHERE len(l.missing_in) > 0
"""

FORK_ROOTS = "WITH RECURSIVE " + EVENT_LINES + r"""
, pl AS (SELECT type, created_at, event_num, repo_id, payload AS p FROM events),
links0 AS (
  SELECT CASE WHEN json_type(p, '$.pull_request.head.repo.id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(p->>'$.pull_request.head.repo.id' AS BIGINT) END AS child,
         CASE WHEN json_type(p, '$.pull_request.base.repo.id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(p->>'$.pull_request.base.repo.id' AS BIGINT) END AS parent,
         created_at, event_num
  FROM pl
  WHERE type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent')
    AND json_type(p, '$.pull_request.head.repo.fork') = 'BOOLEAN' AND (p->>'$.pull_request.head.repo.fork')::BOOLEAN
  UNION ALL
  SELECT CASE WHEN json_type(p, '$.forkee.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(p->>'$.forkee.id' AS BIGINT) END,
         repo_id, created_at, event_num
  FROM pl WHERE type = 'ForkEvent'
),
links AS (
  SELECT child, arg_max(parent, (created_at, event_num)) AS parent FROM links0
  WHERE child IS NOT NULL AND parent IS NOT NULL AND child <> parent GROUP BY child
),
walk AS (
  SELECT child AS node, parent AS cur, 1 AS depth FROM links
  UNION ALL
  SELECT w.node, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.child = w.cur
  WHERE w.depth <= (SELECT count(*) FROM links)
),
ends AS (SELECT node, cur, depth FROM walk WHERE cur NOT IN (SELECT child FROM links))
SELECT l.child AS repo_id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM links l LEFT JOIN ends e ON e.node = l.child
"""

STREAM_EVENT_COUNTS_PER_MINUTE = "WITH " + EVENT_LINES + r"""
SELECT time_bucket(INTERVAL 1 MINUTE, created_at, TIMESTAMP '2000-01-01 00:00:00') AS window_start, type,
       count(*) AS events
FROM events GROUP BY 1, 2
"""

EVENT_PAYLOAD_KEYS = "WITH " + EVENT_LINES + r"""
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) AS rn
    FROM lines WHERE id_ok AND json_type(payload) = 'OBJECT'
  ) WHERE rn = 1
),
m AS (
  SELECT f.event_id, f.type, e.key AS payload_key,
    CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN e.type = 'VARCHAR' THEN 'string'
         WHEN e.type = 'BOOLEAN' THEN 'boolean' WHEN e.type = 'NULL' THEN 'null'
         WHEN e.type = 'OBJECT' THEN 'object' ELSE 'array' END AS kind
  FROM firsts f, json_each(f.payload) e
)
SELECT type, payload_key, count(DISTINCT event_id) AS events, list_sort(list(DISTINCT kind)) AS value_types
FROM m GROUP BY type, payload_key
"""

PRETTY_PRINT_EVENTS = r"""
WITH esc AS (
  SELECT file_name, line_no, replace(replace(replace(line, chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS l
  FROM raw_events
)
SELECT file_name, line_no, CASE WHEN json_valid(l) THEN json_pretty(l::JSON) END AS pretty FROM esc
"""

WRITE_PRETTY_JSON_FILES = r"""
WITH esc AS (
  SELECT file_name, line_no, replace(replace(replace(line, chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS l
  FROM raw_events
)
SELECT file_name, line_no, json_pretty(l::JSON) AS pretty FROM esc WHERE json_valid(l)
"""

USER_ACTIVITY_DOCUMENTS = "WITH " + EVENT_LINES + r"""
, per AS (
  SELECT actor_id, repo_id, count(*) AS n, max(created_at) AS last,
         first(repo_name ORDER BY created_at DESC, event_num DESC) AS name
  FROM events GROUP BY 1, 2
),
users AS (
  SELECT actor_id, sum(n)::BIGINT AS events, max(last) AS last_event_at,
         list({'repo_id': repo_id, 'name': name, 'events': n} ORDER BY n DESC, repo_id) AS repositories
  FROM per GROUP BY 1
)
SELECT u.user_id, u.login, u.gravatar_id AS gravatar_url, u.url, u.avatar_url, coalesce(a.events, 0) AS events,
       a.last_event_at, coalesce(a.repositories, []) AS repositories
FROM src_users u LEFT JOIN users a ON a.actor_id = u.user_id
"""

EVENTS_WITH_USER_VERSION = "WITH " + EVENT_LINES + r"""
, versions AS (
  SELECT user_id, 0::BIGINT AS seq, TIMESTAMP '0001-01-01 00:00:00' AS at, login, gravatar_id, url, avatar_url FROM src_users
  UNION ALL
  SELECT DISTINCT user_id, seq, (changed_at AT TIME ZONE 'UTC')::TIMESTAMP, login, gravatar_id, url, avatar_url FROM user_changes
),
applies AS (
  SELECT e.event_id, max(v.seq) AS seq FROM events e JOIN versions v ON v.user_id = e.actor_id AND v.at <= e.created_at GROUP BY 1
)
SELECT e.event_id, e.actor_id, e.created_at, a.seq, v.login, v.gravatar_id, v.url, v.avatar_url
FROM events e LEFT JOIN applies a ON a.event_id = e.event_id LEFT JOIN versions v ON v.user_id = e.actor_id AND v.seq = a.seq
"""

PULL_REQUESTS_FROM_EVENTS = "WITH " + EVENT_LINES + r"""
, stated AS (
  SELECT created_at, event_num,
    CASE WHEN json_type(payload, '$.pull_request.base.repo.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(payload->>'$.pull_request.base.repo.id' AS BIGINT) END AS repo_id,
    CASE WHEN json_type(payload, '$.pull_request.number') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(payload->>'$.pull_request.number' AS BIGINT) END AS number,
    CASE WHEN json_type(payload, '$.comment.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(payload->>'$.comment.id' AS BIGINT) END AS comment_id,
    CASE WHEN json_type(payload, '$.pull_request.title') = 'VARCHAR' THEN payload->>'$.pull_request.title' END AS title,
    CASE WHEN json_type(payload, '$.pull_request.state') = 'VARCHAR' THEN payload->>'$.pull_request.state' END AS state,
    CASE WHEN json_type(payload, '$.pull_request.user.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(payload->>'$.pull_request.user.id' AS BIGINT) END AS author_id,
    CASE WHEN json_type(payload, '$.pull_request.merged_at') = 'VARCHAR'
         THEN try_cast(payload->>'$.pull_request.merged_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS merged_at
  FROM events
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at DESC, event_num DESC) AS rn
  FROM stated WHERE repo_id IS NOT NULL AND number IS NOT NULL
),
counted AS (SELECT repo_id, number, count(DISTINCT comment_id) AS comments, max(created_at) AS last_event_at FROM ranked GROUP BY 1, 2)
SELECT r.repo_id, r.number, r.title, r.state, r.author_id, r.merged_at, c.comments, c.last_event_at
FROM ranked r JOIN counted c ON c.repo_id = r.repo_id AND c.number = r.number WHERE r.rn = 1
"""

STREAM_REPOSITORY_CACHE = "WITH " + EVENT_LINES + r"""
, per AS (
  SELECT repo_id, count(*) AS n, max(created_at) AS last, first(repo_name ORDER BY created_at DESC, event_num DESC) AS name
  FROM events GROUP BY 1
)
SELECT 'repo:' || repo_id || ':name' AS key, name AS value FROM per WHERE name IS NOT NULL
UNION ALL SELECT 'repo:' || repo_id || ':events', n::VARCHAR FROM per
UNION ALL SELECT 'repo:' || repo_id || ':last_event_at', strftime(last, '%Y-%m-%dT%H:%M:%S.%fZ') FROM per
"""
