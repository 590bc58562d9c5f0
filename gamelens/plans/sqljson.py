"""DuckDB SQL fragments that read loose JSON the way ``functions.jsonx`` does.

Used only by the ``*_SQL`` statements that restate queries in plain SQL.
"""

from __future__ import annotations

_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT')"


def jnum(obj: str, path: str) -> str:
    """A finite number, or a numeric string, at ``path``; else NULL."""
    t = f"json_type({obj}, '{path}')"
    raw = (f"(CASE WHEN {t} IN {_NUM_TYPES} THEN CAST(json_extract_string({obj}, '{path}') AS DOUBLE) "
           f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string({obj}, '{path}')) AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def jint(obj: str, path: str, typ: str = "INTEGER") -> str:
    """``jnum`` truncated toward zero, as Spark casts doubles to integers."""
    return f"CAST(trunc({jnum(obj, path)}) AS {typ})"


def jstr(obj: str, path: str) -> str:
    t = f"json_type({obj}, '{path}')"
    return f"(CASE WHEN {t} NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string({obj}, '{path}') END)"


def jbool(obj: str, path: str) -> str:
    return (f"(CASE WHEN json_type({obj}, '{path}') = 'BOOLEAN' "
            f"THEN CAST(json_extract_string({obj}, '{path}') AS BOOLEAN) END)")


def nonblank(expr: str) -> str:
    return f"(CASE WHEN trim({expr}) <> '' THEN {expr} END)"


def jarray(obj: str, path: str) -> str:
    """The array at ``path`` as a DuckDB list of JSON values (NULL if not an array)."""
    return (f"(CASE WHEN json_type({obj}, '{path}') = 'ARRAY' "
            f"THEN CAST(json_extract({obj}, '{path}') AS JSON[]) END)")


def jobject(text: str) -> str:
    """``text`` as a JSON object, decoding a double-encoded object once; else NULL."""
    inner = f"json_extract_string({text}, '$')"
    return (f"(CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) "
            f"WHEN json_valid({text}) AND json_type({text}) = 'VARCHAR' AND json_valid({inner}) "
            f"AND json_type({inner}) = 'OBJECT' THEN CAST({inner} AS JSON) END)")
