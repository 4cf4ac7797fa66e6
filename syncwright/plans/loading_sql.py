"""Reference SQL (DuckDB) for the user-load jobs, used by the tests."""

JUDGED_LINES = r"""
r AS (
  SELECT load_id, line_no, user_id AS raw_id, trim(user_id, ' ') AS t, login, gravatar_id, url, avatar_url FROM user_loads
),
p AS (
  SELECT *, raw_id IS NULL OR t = '' AS null_id,
    CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END AS pid,
    coalesce(length(login) > 255, false) OR coalesce(length(gravatar_id) > 255, false)
      OR coalesce(length(url) > 255, false) OR coalesce(length(avatar_url) > 255, false) AS too_long
  FROM r
),
q AS (
  SELECT *, list_filter([
      CASE WHEN null_id THEN 'null_user_id' END,
      CASE WHEN NOT null_id AND pid IS NULL THEN 'bad_user_id' END,
      CASE WHEN login IS NULL THEN 'null_login' END,
      CASE WHEN too_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rs
  FROM p
),
firsts AS (
  SELECT pid, arg_min(load_id, (load_id, line_no)) AS f_load, arg_min(line_no, (load_id, line_no)) AS f_line
  FROM q WHERE len(rs) = 0 GROUP BY pid
),
judged AS (
  SELECT q.load_id, q.line_no, CASE WHEN NOT q.null_id THEN q.pid END AS user_id,
    CASE WHEN len(q.rs) > 0 THEN q.rs
         WHEN q.pid IN (SELECT user_id FROM src_users) OR (q.load_id, q.line_no) <> (f.f_load, f.f_line)
         THEN ['existing_key'] ELSE [] END AS reasons
  FROM q LEFT JOIN firsts f ON f.pid = q.pid
)
"""

LOAD_USERS_FROM_FILES = "WITH " + JUDGED_LINES + r"""
SELECT load_id, line_no, user_id, CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       reasons::VARCHAR[] AS reasons
FROM judged
"""

LOAD_FIELD_REJECTS = r"""
WITH f AS (
  SELECT load_id, 'login' AS field, length(login) AS len FROM user_loads
  UNION ALL SELECT load_id, 'gravatar_id', length(gravatar_id) FROM user_loads
  UNION ALL SELECT load_id, 'url', length(url) FROM user_loads
  UNION ALL SELECT load_id, 'avatar_url', length(avatar_url) FROM user_loads
)
SELECT load_id, field, count(*) AS lines, CAST(max(len) AS INTEGER) AS longest
FROM f WHERE len > 255 GROUP BY load_id, field
"""

LOAD_AUDIT = "WITH " + JUDGED_LINES + r"""
SELECT load_id, count(*) AS processed, count(*) FILTER (WHERE len(reasons) = 0) AS inserted,
  count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
  count(*) FILTER (WHERE list_contains(reasons, 'null_user_id')) AS null_user_id,
  count(*) FILTER (WHERE list_contains(reasons, 'bad_user_id')) AS bad_user_id,
  count(*) FILTER (WHERE list_contains(reasons, 'null_login')) AS null_login,
  count(*) FILTER (WHERE list_contains(reasons, 'too_long')) AS too_long,
  count(*) FILTER (WHERE list_contains(reasons, 'existing_key')) AS existing_key
FROM judged GROUP BY load_id
"""
