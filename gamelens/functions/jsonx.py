"""Loose-JSON helpers built on Spark's VARIANT type.

Provider payloads are stored as JSON text whose shape varies by action and
whose numbers sometimes arrive as strings.  These helpers parse once into a
VARIANT and read typed fields with native expressions, so the work stays in
whole-stage code generation instead of Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_object_text(text) -> Column:
    """True when ``text`` is one complete JSON object (not a string or array)."""
    t = F.trim(_c(text))
    return (t.startswith("{") & t.endswith("}") & F.try_parse_json(t).isNotNull())


def parse_object(text, unwrap_string: bool = True) -> Column:
    """Parse ``text`` into a VARIANT object, or null.

    With ``unwrap_string`` a body that is itself a JSON string holding an
    object (double-encoded) is parsed once more.
    """
    t = F.trim(_c(text))
    direct = F.when(t.startswith("{") & t.endswith("}"), F.try_parse_json(t))
    if not unwrap_string:
        return direct
    inner = F.trim(F.try_variant_get(F.try_parse_json(t), "$", "string"))
    nested = F.when(t.startswith('"') & inner.startswith("{") & inner.endswith("}"),
                    F.try_parse_json(inner))
    return F.coalesce(direct, nested)


def vtype(v, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<..>``...)."""
    return F.schema_of_variant(F.try_variant_get(_c(v), path, "variant"))


def vnum(v, path: str) -> Column:
    """A finite number at ``path``: JSON numbers, or numeric strings; else null.

    Booleans, objects, blank or non-numeric strings, NaN and infinities give
    null.
    """
    x = F.try_variant_get(_c(v), path, "variant")
    t = F.schema_of_variant(x)
    from_num = F.try_variant_get(x, "$", "double")
    from_str = F.trim(F.try_variant_get(x, "$", "string")).try_cast("double")
    val = (F.when(t.rlike(_NUMERIC_TYPES), from_num)
           .when(t == "STRING", from_str))
    return F.when(~F.isnan(val) & (F.abs(val) < F.lit(float("inf"))), val)


def vstr(v, path: str) -> Column:
    """The string (or scalar rendered as text) at ``path``; null otherwise."""
    x = F.try_variant_get(_c(v), path, "variant")
    t = F.schema_of_variant(x)
    return F.when(~t.startswith("OBJECT") & ~t.startswith("ARRAY") & ~F.is_variant_null(x),
                  F.try_variant_get(x, "$", "string"))


def vjson(v, path: str = "$") -> Column:
    """The value at ``path`` re-serialised as JSON text; null when absent."""
    x = F.try_variant_get(_c(v), path, "variant")
    return F.when(x.isNotNull() & ~F.is_variant_null(x), F.to_json(x))


def varray(v, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def vbool(v, path: str) -> Column:
    """A JSON boolean at ``path``; anything else is null."""
    x = F.try_variant_get(_c(v), path, "variant")
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def nonblank(col) -> Column:
    """``col`` unless it is null, empty or only spaces."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


def first_nonblank(*cols) -> Column:
    return F.coalesce(*[nonblank(c) for c in cols])


def evaluate_once(df, keep, **cols: Column):
    """``df`` reduced to ``keep`` plus ``cols``, each evaluated once per row.

    A filter on a projected expression (``parsed.isNotNull()``) is pushed
    below the projection and evaluates the expression again, so a document
    would be parsed twice.  An ``inline`` generator stops that push, and the
    parse runs once.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))
    return df.select(*keep, F.inline(packed))
