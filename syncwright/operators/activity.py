"""Jobs over activity events: users and repositories from events, rollups, hot keys,
fork chains, late and repeated deliveries, payload profiles and sketches.

Inputs are the per-line frame of ``parse_event_lines`` and, where events must be
counted once, its de-duplicated form ``distinct_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.functions.jsontext import STRUCTURE, WHOLE, iso_utc_timestamp
from syncwright.functions.timecols import micros_between, utc_day
from syncwright.operators.versions import first_per_key
from syncwright.session import shared_dir
from syncwright.spec import USERS, TableSpec


def _latest_order() -> F.Column:
    """Latest event first: created_at, then larger numeric id, then line position."""
    return F.struct("created_at", "event_num", "file_name", "line_no")


def extract_users(lines: DataFrame) -> DataFrame:
    """Users rows from event actors; per user the latest event wins.

    Uses every valid line with an integer actor id and an ISO-8601 time; a
    repeated event gives the same candidate twice, which cannot change the winner.
    """
    valid = lines.where(F.col("is_object") & F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
    best = valid.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.max_by(F.struct("actor", "created_at"), _latest_order()).alias("_w")
    )
    return best.select(
        "user_id",
        F.col("_w.actor.login").alias("login"),
        F.col("_w.actor.gravatar_id").alias("gravatar_id"),
        F.col("_w.actor.url").alias("url"),
        F.col("_w.actor.avatar_url").alias("avatar_url"),
        F.col("_w.created_at").alias("last_event_at"),
    )


def extract_repositories(lines: DataFrame) -> DataFrame:
    """Repositories rows from the events' repo; per repository the latest event wins."""
    valid = lines.where(F.col("is_object") & F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
    best = valid.groupBy("repo_id").agg(
        F.max_by(F.struct("repo", "created_at"), _latest_order()).alias("_w")
    )
    return best.select(
        "repo_id",
        F.col("_w.repo.name").alias("name"),
        F.col("_w.repo.url").alias("url"),
        F.col("_w.created_at").alias("last_event_at"),
    )


def upsert_users(users: DataFrame, lines: DataFrame, spec: TableSpec = USERS) -> tuple[DataFrame, DataFrame]:
    """Merge the latest actor row of every user into ``users``; returns (merged, quarantine).

    Actor rows with a null id or a null login are quarantined, not merged. A user
    in both takes the event's values; users only in the table keep theirs.
    """
    actors = extract_users(lines)
    quarantine = actors.where(F.col("login").isNull())
    incoming = actors.where(F.col("login").isNotNull()).select(*spec.columns, F.lit(True).alias("from_events"))
    kept = users.join(incoming.select(spec.key), spec.key, "left_anti").select(*spec.columns, F.lit(False).alias("from_events"))
    return incoming.unionByName(kept), quarantine


def login_drift(events: DataFrame, users: DataFrame) -> DataFrame:
    """(user, event login) pairs where the events' login differs exactly from the table's.

    Events are first reduced per (actor, login), so a hot actor reaches the join
    as a handful of rows.
    """
    per_login = events.groupBy(F.col("actor_id").alias("user_id"), F.col("actor.login").alias("event_login")).agg(
        F.count(F.lit(1)).alias("events"), F.max("created_at").alias("last_seen")
    )
    joined = per_login.join(users.select("user_id", F.col("login").alias("table_login")), "user_id", "inner")
    return joined.where(~F.col("event_login").eqNullSafe(F.col("table_login"))).select(
        "user_id", "table_login", "event_login", "events", "last_seen"
    )


def new_actors(events: DataFrame, users: DataFrame) -> DataFrame:
    """Actors the users table does not hold, with their latest login and activity span."""
    per_actor = events.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.max_by(F.col("actor.login"), F.struct("created_at", "event_num")).alias("login"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_actor.join(users.select("user_id"), "user_id", "left_anti")


def enrich_with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event with the table's login and avatar of its actor (null when unknown)."""
    table = users.select(
        F.col("user_id").alias("actor_id"),
        F.col("login").alias("user_login"),
        F.col("avatar_url").alias("user_avatar_url"),
        F.lit(True).alias("_m"),
    )
    joined = events.select("event_id", "type", "created_at", "actor_id").join(table, "actor_id", "left")
    return joined.select(
        "event_id", "type", "created_at", "actor_id", F.coalesce("_m", F.lit(False)).alias("matched"), "user_login", "user_avatar_url"
    )


def daily_active(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count_distinct("actor_id").alias("active_users"), F.count(F.lit(1)).alias("events")
    )


def active_in_periods(seen: DataFrame, periods: list[int]) -> DataFrame:
    """Exactly how many actors were active in the last ``days`` days, for every day from the first to the last.

    ``seen`` holds each actor once per day (day, actor_id). An activity counts from its day until the
    period is over or the actor's next activity takes its place. So each gives one start and one end, and
    their running sum is the answer: no actor is looked at for every day of a period.
    """
    following = F.lead("day").over(Window.partitionBy("actor_id").orderBy("day"))
    spans = seen.withColumn("_next", following).withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    steps = F.array(
        F.struct("day", F.lit(1).alias("step")),
        F.struct(F.least("_next", F.date_add("day", F.col("days"))).alias("day"), F.lit(-1).alias("step")),
    )
    changes = spans.select("days", F.inline(steps)).groupBy("days", "day").agg(F.sum("step").alias("step"))
    # From here on there is one row per day and period.
    bounds = seen.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.expr("sequence(first, last)")).alias("day")).withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    running = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("days").orderBy("day"))
    return calendar.join(changes, ["days", "day"], "left").select("day", "days", running.alias("active_users"))


def repo_daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("repo_id", utc_day(F.col("created_at")).alias("day"), "type").agg(
        F.count(F.lit(1)).alias("events")
    )


def top_actors(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most active actors (ties: smaller id) and their share of all events.

    Counts per actor are aggregated once (partial aggregation absorbs a hot
    actor) and kept for the two small reads: the total and a top-k that keeps
    ``top`` candidates per partition. The result is at most ``top`` rows.
    """
    spark = events.sparkSession
    per_actor = events.groupBy("actor_id").agg(F.count(F.lit(1)).alias("events")).persist()
    try:
        total = per_actor.agg(F.sum("events")).first()[0] or 0
        leaders = per_actor.orderBy(F.col("events").desc(), F.col("actor_id").asc()).limit(top).collect()
    finally:
        per_actor.unpersist()
    rows = [(i + 1, r["actor_id"], r["events"], r["events"] / total if total else None) for i, r in enumerate(leaders)]
    return spark.createDataFrame(rows, "rank int, actor_id bigint, events bigint, share double")


def late_arrivals(events: DataFrame) -> DataFrame:
    """Events whose time is before the hour named in their file ('events/YYYY-MM-DDTHH...')."""
    hour_text = F.regexp_extract(F.col("file_name"), r"events/(\d{4}-\d{2}-\d{2}T\d{2})", 1)
    file_hour = F.when(hour_text != "", F.try_to_timestamp(F.concat(hour_text, F.lit(":00:00+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    out = events.select("event_id", "file_name", "created_at", file_hour.alias("file_hour"))
    return out.where(F.col("created_at") < F.col("file_hour")).select(
        "event_id", "file_name", "created_at", "file_hour", micros_between(F.col("file_hour"), F.col("created_at")).alias("lag_us")
    )


def repeated_events(lines: DataFrame) -> DataFrame:
    """Event ids found on two or more valid lines, with the first line holding them."""
    valid = lines.where(F.col("id_ok"))
    per_id = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("file_name", "line_no")).alias("_first")
    )
    return per_id.where(F.col("copies") >= 2).select(
        "event_id", "copies", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line")
    )


_JSON_TYPE = {"integer": "number", "big_integer": "number", "fraction": "number"}


def payload_keys(lines: DataFrame) -> DataFrame:
    """Per event type and top-level payload key: events holding it and its JSON value types.

    ``lines`` must come from ``parse_event_lines(..., payload_members=True)``: the
    member kinds come from the one strict parse of each line.
    """
    candidates = lines.where(F.col("id_ok") & (F.col("payload_kind") == "object"))
    firsts = first_per_key(
        candidates.select("event_id", "file_name", "line_no", "type", "payload_members"), "event_id", ["file_name", "line_no"]
    )
    members = firsts.select("type", F.explode("payload_members").alias("payload_key", "kind"))
    as_type = F.coalesce(F.element_at(F.create_map(*[x for k, v in _JSON_TYPE.items() for x in (F.lit(k), F.lit(v))]), F.col("kind")), F.col("kind"))
    return members.groupBy("type", "payload_key").agg(
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set(as_type)).alias("value_types")
    )


def path_kinds(events: DataFrame) -> DataFrame:
    """Per event type and path in ``payload_paths``: all kinds of value found there, and the events that have one.

    Events of one structure are counted first, so its paths are listed once and not for every event.
    """
    structures = events.groupBy("type", "payload_paths").agg(F.count(F.lit(1)).alias("n"))
    paths = structures.select("type", "n", F.explode(F.from_json("payload_paths", STRUCTURE, WHOLE)).alias("entry"))
    paths = paths.select("type", "n", F.col("entry")[0].alias("path"), F.slice("entry", 2, F.size("entry") - 1).alias("kinds"))
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds"))))  # few sets of kinds occur
    return paths.groupBy("type", "path").agg(every.alias("kinds"), F.sum("n").alias("events"))


# The payload fields fork links are read from.
FORK_PAYLOAD_FIELDS = (
    "struct<pull_request struct<head struct<repo struct<id bigint, fork boolean>>, base struct<repo struct<id bigint>>>, "
    "forkee struct<id bigint>>"
)

PULL_REQUEST_TYPES = ("PullRequestEvent", "PullRequestReviewCommentEvent")


def fork_links(events: DataFrame) -> DataFrame:
    """Child-to-parent repository links; a child with several parents keeps the
    parent of its latest event. Self-links are ignored.

    ``events`` carry ``payload_struct`` read with ``FORK_PAYLOAD_FIELDS``
    (``parse_event_lines(..., payload_fields=FORK_PAYLOAD_FIELDS)``).
    """
    with_p = events.select("type", "created_at", "event_num", "repo_id", F.col("payload_struct").alias("p"))
    pr = with_p.where(F.col("type").isin(*PULL_REQUEST_TYPES) & (F.col("p.pull_request.head.repo.fork") == F.lit(True))).select(
        F.col("p.pull_request.head.repo.id").alias("child"), F.col("p.pull_request.base.repo.id").alias("parent"), "created_at", "event_num"
    )
    fork = with_p.where(F.col("type") == "ForkEvent").select(
        F.col("p.forkee.id").alias("child"), F.col("repo_id").alias("parent"), "created_at", "event_num"
    )
    links = pr.unionByName(fork).where(F.col("child").isNotNull() & F.col("parent").isNotNull() & (F.col("child") != F.col("parent")))
    return links.groupBy("child").agg(F.max_by("parent", F.struct("created_at", "event_num")).alias("parent"))


def resolve_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Root and depth of every child by pointer jumping.

    Each round a node takes over the pointer of the node it points to, so the distance covered
    doubles and a chain of length L settles in about log2(L) rounds. Nodes that reached a
    parentless node are set aside; a round moves and writes only the others. Those whose distance
    exceeds the number of links are on a cycle, or lead into one, and get null root and depth.
    """
    shared_dir(spark)
    # The links come from parsing every event; materialise them once so the
    # rounds below do not parse again.
    links = links.checkpoint()
    n_links = links.count()
    parents = links.select(F.col("child").alias("anc"), F.lit(True).alias("goes_on"))

    def parted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = rows.join(parents, "anc", "left").select("node", "anc", "depth", "goes_on").checkpoint()
        return rows.where("goes_on IS NULL").drop("goes_on"), rows.where("goes_on").drop("goes_on")

    settled, active = parted(links.select(F.col("child").alias("node"), F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("depth")))
    while active.where(F.col("depth") <= F.lit(n_links)).limit(1).count():
        pointers = settled.unionByName(active).select(F.col("node").alias("anc"), F.col("anc").alias("further"), F.col("depth").alias("more"))
        done, active = parted(active.join(pointers, "anc").select("node", F.col("further").alias("anc"), (F.col("depth") + F.col("more")).alias("depth")))
        settled = settled.unionByName(done)
    found = settled.select(F.col("node").alias("repo_id"), F.col("anc").alias("root_id"), F.col("depth").cast("int").alias("depth"))
    return found.unionByName(active.select(F.col("node").alias("repo_id")), allowMissingColumns=True)


def approx_distinct_actors(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per UTC day (relative error ``rsd``)."""
    valid = lines.where(F.col("is_object") & F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
    return valid.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.approx_count_distinct("actor_id", rsd).cast("double").alias("actors_estimate")
    )


def approx_heavy_repos(lines: DataFrame, support: float = 0.01, max_tracked: int = 8192) -> DataFrame:
    """Heavy-hitter repositories from one pass of a frequent-items sketch.

    The sketch tracks ``max_tracked`` items, so every estimate is within a small
    fraction of N (about 3.5 N / max_tracked, well under 0.25% here); a
    repository is reported when its estimate reaches 0.75 * ``support`` * N,
    which reports every repository at ``support`` and none below half of it.
    """
    valid = lines.where(F.col("is_object") & F.col("repo_id").isNotNull()).select("repo_id")
    k = int(1.0 / (0.75 * support * 0.5)) + 1
    summary = valid.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(repo_id, {k}, {max_tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.75 * support) * F.col("n")).select(
        F.col("t.item").cast("bigint").alias("repo_id"), F.col("t.count").cast("bigint").alias("events_estimate")
    )


def user_activity(events: DataFrame, users: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Every user with the number and latest time of their events and the repositories they were active in.

    Events are counted per user and repository first, so a user with a third of
    all events reaches the second grouping as one row per repository. The list of
    repositories is complete, busiest first, so it is as long as the user's own activity is wide.
    """
    latest = F.struct("created_at", "event_num")
    per_repository = events.groupBy(F.col("actor_id").alias(spec.key), "repo_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("created_at").alias("last"), F.max_by(F.col("repo.name"), latest).alias("name")
    )
    listed = F.array_sort(F.collect_list(F.struct((-F.col("events")).alias("order"), "repo_id", "name", "events")))
    per_user = per_repository.groupBy(spec.key).agg(
        F.sum("events").alias("events"), F.max("last").alias("last_event_at"), listed.alias("listed")
    )
    repositories = F.transform("listed", lambda r: F.struct(r["repo_id"].alias("repo_id"), r["name"].alias("name"), r["events"].alias("events")))
    return users.join(per_user, spec.key, "left").select(
        spec.key,
        *[F.col(c).alias(spec.target_name(c)) for c in spec.value_columns],
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "last_event_at",
        F.coalesce(repositories, F.array().cast("array<struct<repo_id:bigint,name:string,events:bigint>>")).alias("repositories"),
    )


_HOUR = 3_600_000_000
_BEFORE_ALL = -(2**62)


def with_version_then(events: DataFrame, snapshot: DataFrame, changes: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Every event (event_id, actor_id, created_at) with its actor's row as it stood at that time.

    The snapshot is seq 0 and older than every event. Of the changes made until
    the event's time, the highest seq applies. It is a running maximum over time, taken
    per user and hour, plus the maximum of that user's earlier hours, so a busy user
    is many small windows. The events are written once, as they are read twice.
    """
    shared_dir(events.sparkSession)
    events = events.select("event_id", F.col("actor_id").alias(spec.key), F.col("created_at").alias("at")).checkpoint()
    first = snapshot.select(
        spec.key, F.lit(None).cast("timestamp").alias("at"), F.struct(F.lit(0).cast("bigint").alias("seq"), *spec.value_columns).alias("version")
    )
    later = changes.where(F.col("changed_at").isNotNull()).select(
        spec.key, F.col("changed_at").alias("at"), F.struct("seq", *spec.value_columns).alias("version")
    )
    rows = first.unionByName(later).unionByName(events, allowMissingColumns=True)
    hour = F.coalesce(F.floor(F.unix_micros("at") / _HOUR).cast("bigint"), F.lit(_BEFORE_ALL))
    rows = rows.withColumn("hour", hour)
    # At the same instant the change comes before the event.
    until = Window.partitionBy(spec.key, "hour").orderBy("at", F.col("event_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(spec.key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(spec.key, "hour").agg(F.max("version").alias("highest"))
    hours = hours.select(spec.key, "hour", F.max("highest").over(earlier).alias("carried"))
    found = rows.withColumn("inside", F.max("version").over(until)).where(F.col("event_id").isNotNull())
    return found.join(hours, [spec.key, "hour"]).select(
        "event_id", F.col(spec.key).alias("actor_id"), F.col("at").alias("created_at"), F.greatest("inside", "carried").alias("version")
    ).select("event_id", "actor_id", "created_at", "version.*")


# Members of a pull request event, by the column they are read into.
PULL_REQUEST_INTS = {
    "base_repo_id": "payload.pull_request.base.repo.id",
    "number": "payload.pull_request.number",
    "author_id": "payload.pull_request.user.id",
    "comment_id": "payload.comment.id",
}
PULL_REQUEST_TEXTS = {
    "title": "payload.pull_request.title",
    "state": "payload.pull_request.state",
    "merged_text": "payload.pull_request.merged_at",
}


def pull_requests(events: DataFrame) -> DataFrame:
    """One row per pull request (base repository and number) with the state of its latest event.

    ``events`` carry the columns of ``PULL_REQUEST_INTS`` and ``PULL_REQUEST_TEXTS``. A value missing from the
    latest event is null, whatever earlier events said. Review comments count once each.
    """
    stated = events.where(F.col("base_repo_id").isNotNull() & F.col("number").isNotNull())
    state = F.struct("title", "state", "author_id", iso_utc_timestamp("merged_text").alias("merged_at"))
    return stated.groupBy(F.col("base_repo_id").alias("repo_id"), "number").agg(
        F.max_by(state, F.struct("created_at", "event_num")).alias("latest"),
        F.count_distinct("comment_id").alias("comments"),
        F.max("created_at").alias("last_event_at"),
    ).select("repo_id", "number", "latest.*", "comments", "last_event_at")
