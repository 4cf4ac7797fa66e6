"""Typed views over the three JSON inputs: event lines, change messages, user documents.

Each parser keeps every input row and adds typed columns plus the facts the
validity rules are built from. The kinds of the members a rule needs come from
one strict parse per row (``json_kinds`` / ``json_member_kinds``); typed values
come from ``from_json`` with an explicit schema, on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions.jsontext import WHOLE, escape_control_chars, iso_utc_timestamp, json_facts, json_kinds, json_member_kinds
from syncwright.operators.versions import first_per_key
from syncwright.spec import USERS, TableSpec

EVENT_SCHEMA = (
    "id string, type string, "
    "actor struct<id bigint, login string, display_login string, gravatar_id string, url string, avatar_url string>, "
    "repo struct<id bigint, name string, url string>, payload string, public boolean, created_at string, "
    "org struct<id bigint>"
)
# The same without the payload, which can be tens of kilobytes per line.
EVENT_SCHEMA_NO_PAYLOAD = EVENT_SCHEMA.replace("payload string, ", "")

MESSAGE_SCHEMA = "gravatar_id string, url string, avatar_url string"


def member_kind(kinds: Column, name: str) -> Column:
    """Kind of top-level member ``name``: 'absent' when the object lacks it."""
    return F.coalesce(kinds[name], F.lit("absent"))


def _json_value_text(text: Column, kind: Column) -> Column:
    """JSON text of a value read as a string by ``from_json`` (strings get their quotes back)."""
    quoted = F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'^\{"v":(.*)\}\z', 1)
    return F.when(kind == "string", quoted).when(kind == "absent", F.lit(None)).otherwise(text)


EVENT_KIND_MEMBERS = ["id", "type", "payload"]
EVENT_INTS = {"actor_id": "actor.id", "repo_id": "repo.id"}
EVENT_TEXTS = {"id_text": "id", "created_at_text": "created_at"}


def parse_event_lines(
    raw: DataFrame,
    with_payload: bool = True,
    payload_members: bool = False,
    payload_paths: bool = False,
    payload_fields: str | None = None,
    ints: dict[str, str] | None = None,
    texts: dict[str, str] | None = None,
) -> DataFrame:
    """One row per raw line with its escaped text and typed event fields.

    Columns: file_name, line_no, line (escaped), is_object, id_ok, type_ok,
    event_id, event_num (id as decimal(38,0) for ordering), actor_id, repo_id,
    created_at, and from the JVM parse type, actor, repo, org_id, public,
    payload (JSON text) and payload_kind.

    The validity columns come from the strict parse alone, so filters on them
    never re-parse the text on the JVM; ``from_json`` runs once, after them.
    Jobs that do not read the payload pass ``with_payload=False`` so it is not
    re-serialised (``payload`` is then null). ``payload_members`` adds
    ``payload_members``, the member kinds of an object payload, from the same
    strict parse, and ``payload_paths`` adds ``payload_paths``, all paths below the payload
    with the kinds found there, as one text (see ``structure_text``). ``payload_fields`` (a struct type) reads just those payload
    fields into ``payload_struct`` in the same JVM parse, instead of the text.
    ``ints`` and ``texts`` (column name to dotted path) add members read by the strict
    parse: null unless the value is a 64-bit integer, or a string.
    """
    ints, texts = ints or {}, texts or {}
    escaped = raw.select("file_name", "line_no", escape_control_chars("line").alias("line"))
    payload_text = with_payload and not payload_fields
    facts = json_facts(
        "line",
        EVENT_KIND_MEMBERS,
        EVENT_INTS | ints,
        EVENT_TEXTS | texts,
        members="payload" if payload_members else None,
        deep_member="payload" if payload_text else None,
        paths="payload" if payload_paths else None,
    )
    if payload_fields:
        schema = EVENT_SCHEMA.replace("payload string", f"payload {payload_fields}")
    else:
        schema = EVENT_SCHEMA if with_payload else EVENT_SCHEMA_NO_PAYLOAD
    checked = escaped.select("*", facts.alias("_f"))
    text = F.coalesce("_f.short_text", "line") if payload_text else F.col("line")
    parsed = checked.select("*", F.from_json(text, schema, WHOLE).alias("_e"))
    kinds = F.col("_f.kinds")
    is_object = kinds.isNotNull()
    id_text = F.col("_f.id_text")
    digits = is_object & id_text.rlike(r"^[0-9]+\z")
    id_ok = digits & id_text.try_cast("bigint").isNotNull()
    payload_kind = F.when(is_object, kinds[2])
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        is_object.alias("is_object"),
        id_ok.alias("id_ok"),
        (is_object & (kinds[1] == "string")).alias("type_ok"),
        F.when(id_ok, id_text.try_cast("bigint")).alias("event_id"),
        F.when(digits, id_text.try_cast("decimal(38,0)")).alias("event_num"),
        F.col("_f.actor_id").alias("actor_id"),
        F.col("_f.repo_id").alias("repo_id"),
        iso_utc_timestamp(F.col("_f.created_at_text")).alias("created_at"),
        F.when(is_object, F.col("_e.type")).alias("type"),
        F.when(is_object, F.col("_e.actor")).alias("actor"),
        F.when(is_object, F.col("_e.repo")).alias("repo"),
        F.when(is_object, F.col("_e.org.id")).alias("org_id"),
        F.when(is_object, F.col("_e.public")).alias("public"),
        (F.coalesce("_f.deep_text", F.when(is_object, _json_value_text(F.col("_e.payload"), payload_kind))) if payload_text
         else F.lit(None).cast("string")).alias("payload"),
        payload_kind.alias("payload_kind"),
        *([F.col("_f.members").alias("payload_members")] if payload_members else []),
        *([F.col("_f.paths").alias("payload_paths")] if payload_paths else []),
        *([F.when(is_object, F.col("_e.payload")).alias("payload_struct")] if payload_fields else []),
        *[F.col(f"_f.{name}").alias(name) for name in [*ints, *texts]],
    )


def ingest_valid(lines: DataFrame) -> Column:
    """Validity rule of the events table: digit-string id, string type, integer
    actor and repo ids, ISO-8601 UTC created_at, all in exactly one JSON object."""
    return (
        F.col("id_ok")
        & F.col("type_ok")
        & F.col("actor_id").isNotNull()
        & F.col("repo_id").isNotNull()
        & F.col("created_at").isNotNull()
    )


EVENT_COLUMNS = ["event_num", "type", "actor_id", "actor", "repo_id", "repo", "org_id", "public", "created_at", "payload"]


def distinct_events(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid lines, one per event id: the line with the smallest (file_name, line_no).

    Only ``columns`` (default: all event columns) travel through the
    de-duplicating shuffle, so a rollup that needs the actor and the time does
    not move the payload text.
    """
    keep = ["event_id", "file_name", "line_no"] + [c for c in (columns or EVENT_COLUMNS) if c not in ("event_id", "file_name", "line_no")]
    valid = lines.where(ingest_valid(lines)).select(*keep)
    return first_per_key(valid, "event_id", ["file_name", "line_no"])


def events_table(distinct: DataFrame, *extra: str) -> DataFrame:
    """The typed events table from distinct valid events (plus ``extra`` columns)."""
    return distinct.select(
        "event_id",
        "type",
        "actor_id",
        F.col("actor.login").alias("actor_login"),
        "repo_id",
        F.col("repo.name").alias("repo_name"),
        "org_id",
        "public",
        "created_at",
        "payload",
        *extra,
    )


MESSAGE_KIND_MEMBERS = ["changed_at"]
MESSAGE_INTS = {"seq": "seq", "user_id": "user_id"}
MESSAGE_TEXTS = {"op": "op", "login": "login", "changed_at_text": "changed_at"}


def parse_change_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its decoding facts and typed change fields.

    Columns: partition, offset, timestamp, key, value, utf8, is_object, fields_ok,
    changed_at_ok, usable, and the change fields (null unless usable). Usability
    comes from the strict parse alone; the text of the optional fields is read
    by ``from_json`` (non-string values as their JSON text).
    """
    # A missing value breaks no encoding: it is no JSON object.
    utf8 = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(True))
    with_text = messages.select(
        "partition", "offset", "timestamp", "key", "value",
        utf8.alias("utf8"),
        F.when(utf8, F.col("value").cast("string")).alias("_text"),
    )
    facts = json_facts("_text", MESSAGE_KIND_MEMBERS, MESSAGE_INTS, MESSAGE_TEXTS)
    parsed = with_text.select("*", facts.alias("_f"), F.from_json("_text", MESSAGE_SCHEMA, WHOLE).alias("_m"))
    is_object = F.col("_f.kinds").isNotNull()
    changed_kind = F.col("_f.kinds")[0]
    changed_at = iso_utc_timestamp(F.col("_f.changed_at_text"))
    fields_ok = (
        is_object
        & F.col("_f.seq").isNotNull()
        & F.col("_f.user_id").isNotNull()
        & F.col("_f.op").isin("I", "U")
        & F.col("_f.login").isNotNull()
    )
    changed_ok = changed_kind.isin("absent", "null") | ((changed_kind == "string") & changed_at.isNotNull())
    usable = F.coalesce(fields_ok & changed_ok, F.lit(False))
    return parsed.select(
        "partition", "offset", "timestamp", "key", "value", "utf8",
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        F.coalesce(fields_ok, F.lit(False)).alias("fields_ok"),
        F.coalesce(changed_ok, F.lit(False)).alias("changed_at_ok"),
        usable.alias("usable"),
        F.when(usable, F.col("_f.seq")).alias("seq"),
        F.when(usable, F.col("_f.op")).alias("op"),
        F.when(usable, changed_at).alias("changed_at"),
        F.when(usable, F.col("_f.user_id")).alias("user_id"),
        F.when(usable, F.col("_f.login")).alias("login"),
        F.when(usable, F.col("_m.gravatar_id")).alias("gravatar_id"),
        F.when(usable, F.col("_m.url")).alias("url"),
        F.when(usable, F.col("_m.avatar_url")).alias("avatar_url"),
    )


def parse_documents(docs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """One row per exported document with member kinds and the typed fields of ``spec``.

    Columns: oid, doc, kinds (map of top-level member to kind, null unless the
    text is exactly one JSON object), is_object, the key (null unless an integer
    within 64 bits), every other column (JSON text for
    non-string values, null when absent), and the kind of each as ``<column>_kind``.
    """
    schema = ", ".join([f"{spec.key} bigint", *[f"{name} string" for name in spec.target_fields]])
    parsed = docs.select("oid", "doc", json_member_kinds("doc").alias("kinds"), F.from_json("doc", schema, WHOLE).alias("_d"))
    kinds = F.col("kinds")
    is_object = kinds.isNotNull()
    cols = [
        "oid",
        "doc",
        "kinds",
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        F.when(is_object & (member_kind(kinds, spec.key) == "integer"), F.col(f"_d.{spec.key}")).alias(spec.key),
        F.when(is_object, member_kind(kinds, spec.key)).alias(f"{spec.key}_kind"),
    ]
    for column in spec.value_columns:
        field = spec.target_name(column)
        kind = member_kind(kinds, field)
        value = F.when(kind.isin("absent", "null"), F.lit(None).cast("string")).otherwise(F.col(f"_d.{field}"))
        cols.append(F.when(is_object, value).alias(column))
        cols.append(F.when(is_object, kind).alias(f"{column}_kind"))
    return parsed.select(*cols)


def valid_document(parsed: DataFrame, spec: TableSpec = USERS, strict_optional: bool = True) -> Column:
    """Collection rule: an integer key, required fields strings, and (when ``strict_optional``)
    all other fields absent, null or strings."""
    rule = F.col("is_object") & (F.col(f"{spec.key}_kind") == "integer")
    for column in spec.value_columns:
        kind = F.col(f"{column}_kind")
        if column in spec.required:
            rule = rule & (kind == "string")
        elif strict_optional:
            rule = rule & kind.isin("absent", "null", "string")
    return F.coalesce(rule, F.lit(False))


def parse_json_records(
    df: DataFrame, column: str, schema: str, control_chars: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse a JSON text column with an explicit schema; set aside malformed rows.

    Returns ``(parsed, quarantine)``: rows whose text is exactly one JSON object
    get a ``parsed`` struct; all other rows (truncated, empty, an unescaped
    inner quote, trailing text, byte-order mark) go to the quarantine with their
    text unchanged. Raw control characters inside strings are tolerated unless
    ``control_chars`` is false.
    """
    options = WHOLE | ({"allowUnquotedControlChars": "true"} if control_chars else {})
    checked = df.select(
        "*",
        json_kinds(column, [], control_chars).alias("_kinds"),
        F.from_json(F.col(column), schema, options).alias("parsed"),
    )
    ok = checked.where(F.col("_kinds").isNotNull()).drop("_kinds")
    bad = checked.where(F.col("_kinds").isNull()).drop("_kinds", "parsed")
    return ok, bad
