"""What JSON documents look like inside: the paths they hold and the kinds of their values.

Spark's own JSON functions don't say whether a number was written with a fraction, and can't walk
documents of any depth, so bodies go to Python in Arrow batches. Each gives back one short list of
distinct paths, whatever its length; Spark merges these lists.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of values as bits, so that merging is a bitwise or; null has none.
OBJECT, ARRAY, STRING, BOOLEAN, LONG, LARGE, DOUBLE = (1 << i for i in range(7))
NUMBER = LONG | LARGE | DOUBLE


class Number(int):
    """A number of a document, reduced to its kind."""


def whole(text: str) -> Number:
    return Number(LONG if len(text) < 19 or (len(text) < 21 and -(2**63) <= int(text) < 2**63) else LARGE)


def parsed(body: str) -> dict:
    """A document with its numbers replaced by their kinds; of a repeated key the last value stays."""
    return json.loads(body, parse_int=whole, parse_float=lambda text: Number(DOUBLE))


def kind(value: object) -> int:
    if isinstance(value, Number):
        return int(value)
    return {dict: OBJECT, list: ARRAY, str: STRING, bool: BOOLEAN}.get(type(value), 0)


def text(key: str) -> str:
    """A key as valid UTF-8, with half a surrogate pair shown as '?'."""
    return key.encode("utf-8", "replace").decode()


def step(key: str) -> str:
    """What a key adds to a path."""
    return "." + text(key).translate({ord(c): "\\" + c for c in "\\.["})


def paths(document: dict) -> Iterator[tuple[str, int]]:
    """Every path below a document, as often as it occurs, with the kind of its value."""
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        if path:
            yield path, kind(value)
        if isinstance(value, dict):
            todo += [(path + step(k), v) for k, v in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", v) for v in value]


@F.pandas_udf(T.ArrayType(T.StructType().add("path", "string").add("kinds", "integer")))
def page_paths(bodies: pd.Series) -> pd.Series:
    """The distinct paths of each page and the kinds of their values. A key adds ``.key``, an array's elements add ``[]``."""

    def found(body: str | None) -> list[dict]:
        kinds: dict[str, int] = {}
        for path, bit in paths(parsed(body)) if body else ():
            kinds[path] = kinds.get(path, 0) | bit
        return [{"path": p, "kinds": k} for p, k in kinds.items()]

    return bodies.map(found)


def merged_type(kinds: Column) -> Column:
    """The one type that holds values of all these kinds: ``string`` if they differ or are all null."""
    number = kinds.bitwiseAND(NUMBER)
    named = {OBJECT: "object", ARRAY: "array", BOOLEAN: "boolean"}
    out = F.when(kinds.bitwiseAND(~NUMBER) != 0, F.lit("string")).when(number >= DOUBLE, "double").when(number >= LARGE, "decimal").when(number > 0, "long")
    for bit, name in named.items():
        out = F.when(kinds == bit, F.lit(name)).otherwise(out)
    return F.coalesce(out, F.lit("string"))


def schema_of(types: dict[str, str]) -> T.StructType:
    """The schema of documents with these types by path.

    Whole numbers beyond 64 bits are read as text, which keeps all their digits, and so are objects
    without keys and arrays without elements.
    """
    below: dict[str, list[tuple[str, str]]] = {}
    for path in types:
        last = re.findall(r"\[\]|\.(?:[^\\.\[]|\\.)*", path, re.DOTALL)[-1]
        below.setdefault(path[: -len(last)], []).append((path, re.sub(r"\\(.)", r"\1", last[1:], flags=re.DOTALL)))

    def built(path: str, name: str) -> T.DataType:
        if name == "object" and path in below:
            return T.StructType([T.StructField(key, built(child, types[child])) for child, key in sorted(below[path])])
        if name == "array" and path in below:
            return T.ArrayType(built(path + "[]", types[path + "[]"]))
        return {"boolean": T.BooleanType(), "long": T.LongType(), "double": T.DoubleType()}.get(name, T.StringType())

    return built("", "object") if below else T.StructType([])


def distinct_names(kind: T.DataType) -> T.DataType:
    """The same type with a number added to fields whose names differ from an earlier one in case only, as tables can't tell them apart."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    fields, used = [], {f.name.lower() for f in kind.fields if f.name == f.name.lower()}
    for field in kind.fields:
        name, n = field.name, 1
        while name.lower() in used and name != name.lower():
            n += 1
            name = f"{field.name}_{n}"
        used.add(name.lower())
        fields.append(T.StructField(name, distinct_names(field.dataType)))
    return T.StructType(fields)
