"""Column functions for JSON text: escaping, strict validity, value kinds, pretty form.

Spark's own JSON readers stop after the first value, so ``{"a":1} junk`` parses
as if the junk were absent, and they cannot tell the number ``5`` from the text
``"5"`` when asked for a string. The rules here need both, so two small
Arrow-batched helpers answer exactly that and nothing more:

* ``json_kinds(col, paths)`` gives, for text that is exactly one JSON object
  (RFC 8259: optional white space around one value, no byte-order mark, no
  trailing text, no ``NaN``), the kind of the value at each path, else null.
* ``json_member_kinds(col, path)`` gives the member names and kinds of the
  object at ``path``.

Typed values are still read on the JVM with ``from_json``, an explicit schema and
``WHOLE`` as options, which is type-strict for integers (``"5"``, ``1.5``, ``1e2`` and
out-of-range numbers read as null).

The helpers are declared nondeterministic only to pin them in place: Catalyst
would otherwise copy a filter that uses them below a repartition and run the
Python step twice.
"""

from __future__ import annotations

import json
import re
import sys
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The helpers below run inside Python workers; shipping them by value means
# executors need only pandas and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Options of ``from_json`` that lift its limits on long numbers, long strings and nesting; beyond them a row's values are lost.
WHOLE = {"maxNumLen": "2147483647", "maxStringLen": "2147483647", "maxNestingDepth": "2147483647"}

# Kinds reported for a JSON value.
ABSENT, STRING, INTEGER, BIG_INTEGER, FRACTION = "absent", "string", "integer", "big_integer", "fraction"
BOOLEAN, NULL, OBJECT, ARRAY = "boolean", "null", "object", "array"

_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1

# ISO-8601 UTC time: date, 'T', time to the second, up to six fractional digits,
# then 'Z' or a zero offset.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]00:?00)\z"


def escape_control_chars(col: Column | str) -> Column:
    """Rewrite raw LF, CR and TAB as the two-character escapes ``\\n``, ``\\r``, ``\\t``.

    Quotes, backslashes and every other character are left alone, so the rewrite
    is not reversible. Runs as three JVM string replacements.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(F.replace(c, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")), F.lit("\t"), F.lit("\\t"))


def iso_utc_timestamp(col: Column | str) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    normalized = F.regexp_replace(c, r"(Z|[+-]00:?00)\z", "+00:00")
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class _LongInteger:
    """An integer of more digits than any 64-bit one has; its value is never needed."""


def _integer(text: str):
    return int(text) if len(text) <= 20 else _LongInteger()


def _clean(text: str) -> str:
    """The text as the JVM stores it: half of a surrogate pair becomes a question mark."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _kind(value) -> str:
    if value is None:
        return NULL
    if isinstance(value, _LongInteger):
        return BIG_INTEGER
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, int):
        return INTEGER if _INT64_MIN <= value <= _INT64_MAX else BIG_INTEGER
    if isinstance(value, float):
        return FRACTION
    if isinstance(value, str):
        return STRING
    if isinstance(value, dict):
        return OBJECT
    return ARRAY


_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]', re.DOTALL)
#: Levels that are read as they are, in text too deeply nested for the parser.
_SHALLOW = 100
#: Levels up to which the JVM writes a nested value as text.
JVM_DEPTH = 1000


def _loads_deep(text: str, loads):
    """Parse text nested too deeply for ``loads``: each container far down is checked by itself and left empty."""
    open_containers, at = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0][0] == '"':
            continue
        open_containers[-1].append(text[at : token.start()])
        at = token.end()
        if token[0] in "[{":
            open_containers.append([token[0]])
        elif len(open_containers) == 1:
            raise ValueError("closed but not opened")
        else:
            container = "".join(open_containers.pop()) + token[0]
            if len(open_containers) > _SHALLOW:
                container = "{}" if isinstance(loads(container), dict) else "[]"
            open_containers[-1].append(container)
    if len(open_containers) > 1:
        raise ValueError("opened but not closed")
    return loads("".join(open_containers[0]) + text[at:])


def parse_strict(text: str | None, control_chars: bool = False):
    """``(ok, value)`` for text that is exactly one RFC 8259 JSON value.

    With ``control_chars`` raw control characters are accepted inside strings
    (a common producer fault); everything else stays strict. Of values nested beyond
    the parser's depth, only the upper levels are returned.
    """
    if text is None:
        return False, None
    if not control_chars and "NaN" not in text and "Infinity" not in text:
        # Python's own settings do for nearly every text, and are much faster.
        try:
            return True, json.loads(text)
        except json.JSONDecodeError:
            return False, None
        except (ValueError, RecursionError):
            pass  # an integer of thousands of digits, or deep nesting
    loads = partial(json.loads, parse_int=_integer, parse_constant=_reject_constant, strict=not control_chars)
    try:
        return True, loads(text)
    except RecursionError:
        pass
    except ValueError:
        return False, None
    try:
        return True, _loads_deep(text, loads)
    except ValueError:
        return False, None


def split_deep_member(text: str, name: str) -> tuple[str | None, str | None]:
    """The object's member ``name`` if it is nested too deeply for the JVM to write, and the text with ``{}`` in its place."""
    if text.count("[") + text.count("{") <= JVM_DEPTH:
        return None, None
    depth = deepest = start = 0
    key = before = None
    found = None, None
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth == 2:
                start, deepest, key = token.start(), 0, before
            deepest = max(deepest, depth)
        elif token[0] in "]}":
            if depth == 2 and json.loads(key, strict=False) == name:
                end = token.end()
                found = (text[start:end], text[:start] + "{}" + text[end:]) if deepest > JVM_DEPTH else (None, None)
            depth -= 1
        elif depth == 1:
            before = token[0]
    return found


def _at(value, path: tuple[str, ...]):
    for name in path:
        if not isinstance(value, dict) or name not in value:
            return ABSENT, None
        value = value[name]
    return _kind(value), value


def _step(name: str) -> str:
    return "/" + _clean(name).replace("~", "~0").replace("/", "~1")


_KIND_OF_TYPE = {
    type(None): NULL, bool: BOOLEAN, int: INTEGER, _LongInteger: INTEGER, float: FRACTION, str: STRING, dict: OBJECT, list: ARRAY,
}


def paths_below(value) -> dict[str, tuple[str, ...]]:
    """Every path below an object or array, as ``/name`` and ``/~`` steps, with the kinds found there in order.

    An array's elements share the step ``/~``. In names ``~`` is written ``~0`` and ``/`` is written ``~1``.
    """
    found: dict[str, tuple[str, ...]] = {}
    waiting = [("", value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(path + _step(name), inner) for name, inner in value.items()]
        elif isinstance(value, list):
            elements = path + "/~"
            below = [(elements, inner) for inner in value]
        else:
            continue
        for step in below:
            inner_path, inner = step
            kind = _KIND_OF_TYPE[type(inner)]
            kinds = found.get(inner_path)
            if kinds is None:
                found[inner_path] = (kind,)
            elif kind not in kinds:
                found[inner_path] = tuple(sorted((*kinds, kind)))
            if kind is OBJECT or kind is ARRAY:
                waiting.append(step)
    return found


#: Type of the text that ``structure_text`` writes: for each path an array of the path and its kinds.
STRUCTURE = "array<array<string>>"


#: Structures whose text a task keeps.
_KNOWN_STRUCTURES = 1000


def _form(value) -> tuple:
    """All names and types in ``value``, level by level: equal only for values of one structure."""
    form: list = [type(value)]
    waiting = [value]
    for inner in waiting:  # grows on the way
        if isinstance(inner, dict):
            form.append(tuple(inner))
            values = inner.values()
        elif isinstance(inner, list):
            form.append(len(inner))
            values = inner
        else:
            continue
        types = [*map(type, values)]
        form += types
        if dict in types or list in types:
            waiting += [v for v in values if isinstance(v, (dict, list))]
    return tuple(form)


def structure_text(value, known: dict[tuple, str]) -> str:
    """All paths below ``value`` with their kinds as one JSON text, the same for every value with these paths.

    Most values have the structure of an earlier one, whose text is taken from ``known``.
    """
    form = _form(value)
    if form not in known:
        if len(known) >= _KNOWN_STRUCTURES:
            known.clear()
        known[form] = json.dumps([(path, *kinds) for path, kinds in sorted(paths_below(value).items())])
    return known[form]


def kinds_of(text: str | None, paths: list[tuple[str, ...]], control_chars: bool = False) -> list[str] | None:
    ok, value = parse_strict(text, control_chars)
    if not ok or not isinstance(value, dict):
        return None
    return [_at(value, p)[0] for p in paths]


def member_kinds_of(text: str | None, path: tuple[str, ...]) -> dict[str, str] | None:
    ok, value = parse_strict(text)
    if not ok or not isinstance(value, dict):
        return None
    kind, inner = _at(value, path) if path else (OBJECT, value)
    if kind != OBJECT:
        return None
    return {_clean(name): _kind(v) for name, v in inner.items()}


def json_kinds(col: Column | str, paths: list[str], control_chars: bool = False) -> Column:
    """Array of value kinds at dotted ``paths``; null unless exactly one JSON object.

    Kinds: absent, string, integer (fits in 64 bits), big_integer, fraction
    (any number with a fraction or exponent), boolean, null, object, array.
    ``control_chars`` accepts raw control characters inside strings.
    """
    split = [tuple(p.split(".")) for p in paths]

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _kinds(texts: pd.Series) -> pd.Series:
        return pd.Series([kinds_of(t, split, control_chars) for t in texts], dtype=object)

    return _kinds.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def facts_of(
    text: str | None,
    kind_paths: list[tuple[str, ...]],
    int_paths: list[tuple[str, ...]],
    text_paths: list[tuple[str, ...]],
    control_chars: bool = False,
    members_path: tuple[str, ...] | None = None,
    paths_path: tuple[str, ...] | None = None,
    known: dict[tuple, str] | None = None,
):
    """Kinds at ``kind_paths``, 64-bit integers at ``int_paths`` (None unless the
    value is an integer that fits), strings at ``text_paths`` (None unless a
    JSON string), with ``members_path`` the member kinds of the object
    there, and with ``paths_path`` the ``structure_text`` of the value there; all None unless ``text`` is exactly one JSON object."""
    ok, value = parse_strict(text, control_chars)
    if not ok or not isinstance(value, dict):
        return None, [None] * len(int_paths), [None] * len(text_paths), None, None
    kinds = [_at(value, p)[0] for p in kind_paths]
    ints = []
    for p in int_paths:
        kind, inner = _at(value, p)
        ints.append(inner if kind == INTEGER else None)
    texts = []
    for p in text_paths:
        kind, inner = _at(value, p)
        texts.append(_clean(inner) if kind == STRING else None)
    members = None
    if members_path is not None:
        kind, inner = _at(value, members_path)
        members = {_clean(name): _kind(v) for name, v in inner.items()} if kind == OBJECT else None
    paths = structure_text(_at(value, paths_path)[1], {} if known is None else known) if paths_path else None
    return kinds, ints, texts, members, paths


def json_facts(
    col: Column | str,
    kinds: list[str],
    ints: dict[str, str] | None = None,
    texts: dict[str, str] | None = None,
    control_chars: bool = False,
    members: str | None = None,
    deep_member: str | None = None,
    paths: str | None = None,
) -> Column:
    """One strict parse per row giving the facts validity rules need.

    Returns a struct with ``kinds`` (as ``json_kinds``: null unless exactly one
    JSON object), one bigint field per entry of ``ints`` (output name to dotted
    path; null unless an integer that fits in 64 bits) and one string field per
    entry of ``texts`` (null unless a JSON string). Rules built on these fields
    need no JVM re-parse, so filters on them stay cheap wherever Catalyst
    places them. With ``members`` (a dotted path) the struct also holds
    ``members``, the member kinds of the object there. With ``deep_member`` (a
    top-level name) it holds ``deep_text`` and ``short_text`` (see ``split_deep_member``), and with
    ``paths`` (a dotted path) ``paths``, all paths below the value there with their kinds (see ``structure_text``).
    """
    ints, texts = ints or {}, texts or {}
    kind_paths = [tuple(p.split(".")) for p in kinds]
    int_paths = [tuple(p.split(".")) for p in ints.values()]
    text_paths = [tuple(p.split(".")) for p in texts.values()]
    fields = [T.StructField("kinds", T.ArrayType(T.StringType()))]
    fields += [T.StructField(name, T.LongType()) for name in ints]
    fields += [T.StructField(name, T.StringType()) for name in texts]
    members_path = tuple(members.split(".")) if members else None
    if members_path:
        fields.append(T.StructField("members", T.MapType(T.StringType(), T.StringType())))
    if deep_member:
        fields += [T.StructField("deep_text", T.StringType()), T.StructField("short_text", T.StringType())]
    below = tuple(paths.split(".")) if paths else None
    if below:
        fields.append(T.StructField("paths", T.StringType()))
    int_names, text_names = list(ints), list(texts)
    known: dict[tuple, str] = {}

    @F.pandas_udf(T.StructType(fields))
    def _facts(values: pd.Series) -> pd.DataFrame:
        rows = [facts_of(t, kind_paths, int_paths, text_paths, control_chars, members_path, below, known) for t in values]
        out = {"kinds": pd.Series([r[0] for r in rows], dtype=object)}
        for i, name in enumerate(int_names):
            # Nullable 64-bit integers: ids above 2^53 must not pass through a float.
            out[name] = pd.array([r[1][i] for r in rows], dtype="Int64")
        for i, name in enumerate(text_names):
            out[name] = pd.Series([r[2][i] for r in rows], dtype=object)
        if members_path:
            out["members"] = pd.Series([r[3] for r in rows], dtype=object)
        if deep_member:
            texts = [(None, None) if r[0] is None else split_deep_member(t, deep_member) for t, r in zip(values, rows)]
            out["deep_text"] = pd.Series([t[0] for t in texts], dtype=object)
            out["short_text"] = pd.Series([t[1] for t in texts], dtype=object)
        if below:
            out["paths"] = pd.Series([r[4] for r in rows], dtype=object)
        return pd.DataFrame(out)

    return _facts.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def json_member_kinds(col: Column | str, path: str = "") -> Column:
    """Map of member name to kind for the object at ``path`` (the root when empty)."""
    split = tuple(path.split(".")) if path else ()

    @F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
    def _members(texts: pd.Series) -> pd.Series:
        return pd.Series([member_kinds_of(t, split) for t in texts], dtype=object)

    return _members.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


# --- pretty form -----------------------------------------------------------------

_SURROGATE = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _pairs(pairs):
    return ("obj", pairs)


def _quote(text: str) -> str:
    out = json.dumps(text, ensure_ascii=False)
    return _SURROGATE.sub(lambda m: "\\u%04x" % ord(m.group()), out)


def _scalar(value) -> str:
    if isinstance(value, _Number):
        return str.__str__(value)
    if isinstance(value, str):
        return _quote(value)
    return {True: "true", False: "false", None: "null"}[value]


def _write(value, out: list[str]) -> None:
    """Append the pretty form of ``value``. Open containers wait on a list, so depth is no limit."""
    waiting: list[tuple] = [("", value, 0, "")]
    while waiting:
        before, value, depth, after = waiting.pop()
        out.append(before)
        is_object = isinstance(value, tuple)
        if not is_object and not isinstance(value, list):
            out.append(_scalar(value) + after)
            continue
        items = value[1] if is_object else value
        opening, closing = "{}" if is_object else "[]"
        if not items:
            out.append(opening + closing + after)
            continue
        out.append(opening + "\n")
        pad = "    " * (depth + 1)
        waiting.append(("    " * depth, _Number(closing), depth, after))
        for i in range(len(items) - 1, -1, -1):
            name, inner = (_quote(items[i][0]) + ": ", items[i][1]) if is_object else ("", items[i])
            waiting.append((pad + name, inner, depth + 1, ",\n" if i < len(items) - 1 else "\n"))


def pretty_text(text: str | None) -> str | None:
    """Four-space indented JSON keeping key order, number text and non-ASCII text."""
    if text is None:
        return None
    try:
        value = json.loads(
            text,
            object_pairs_hook=_pairs,
            parse_int=_Number,
            parse_float=_Number,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    out: list[str] = []
    _write(value, out)
    return "".join(out)


def pretty_json(col: Column | str) -> Column:
    """Pretty form of exactly one JSON value per row; malformed text gives null."""

    @F.pandas_udf(T.StringType())
    def _pretty(texts: pd.Series) -> pd.Series:
        return pd.Series([pretty_text(t) for t in texts], dtype=object)

    return _pretty.asNondeterministic()(F.col(col) if isinstance(col, str) else col)
