"""Table descriptions shared by the loaders, the shapers and the validators.

One ``TableSpec`` holds everything the three stores need to know about an
entity: the relational columns and types, the key, the required columns, text
length limits, the prefix of key-value keys and the field renames of the
document and key-value targets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    entity: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    max_length: int | None = 255
    limited: tuple[str, ...] = ()
    target_names: dict[str, str] = field(default_factory=dict)
    set_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        """Non-key columns, in declared order."""
        return [c for c in self.columns if c != self.key]

    def target_name(self, column: str) -> str:
        """Name of ``column`` in the document and key-value targets."""
        return self.target_names.get(column, column)

    @property
    def target_fields(self) -> list[str]:
        return [self.target_name(c) for c in self.value_columns]


USERS = TableSpec(
    name="users",
    entity="user",
    schema=T.StructType(
        [
            T.StructField("user_id", T.LongType(), False),
            T.StructField("login", T.StringType(), False),
            T.StructField("gravatar_id", T.StringType(), True),
            T.StructField("url", T.StringType(), True),
            T.StructField("avatar_url", T.StringType(), True),
        ]
    ),
    key="user_id",
    required=("user_id", "login"),
    max_length=255,
    limited=("login", "gravatar_id", "url", "avatar_url"),
    # The relational column gravatar_id is called gravatar_url in both replicas.
    target_names={"gravatar_id": "gravatar_url"},
    set_key="user_id",
)

REPOSITORIES = TableSpec(
    name="repositories",
    entity="repo",
    schema=T.StructType(
        [
            T.StructField("repo_id", T.LongType(), False),
            T.StructField("name", T.StringType(), True),
            T.StructField("url", T.StringType(), True),
        ]
    ),
    key="repo_id",
    required=("repo_id",),
    max_length=255,
    limited=("name", "url"),
    set_key="repo_id",
)

# The key-value store holds one field of a repository, its name
# (repo:<id>:name), and the index set repo_id.
REPOSITORY_NAMES = TableSpec(
    name="repositories",
    entity="repo",
    schema=T.StructType([T.StructField("repo_id", T.LongType(), False), T.StructField("name", T.StringType(), True)]),
    key="repo_id",
    required=("repo_id",),
    max_length=255,
    limited=("name",),
    set_key="repo_id",
)
