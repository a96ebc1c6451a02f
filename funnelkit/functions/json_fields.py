"""Scalar reads from JSON documents held as text.

A document is parsed once per row (``try_parse_json`` to a VARIANT) and every
field is read from that value.  Semantics per field:

* a JSON string gives its text; an empty string gives NULL;
* a number or boolean gives its text as written in the document;
* a missing key, JSON null, list or object gives NULL;
* every field of a malformed document is NULL.

Field names may contain dots (``"segments.date"`` is one key, not a path);
nested keys are addressed as a list of steps, e.g. ``("metrics", "spend")``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Path = str | Sequence[str]


def _steps(path: Path) -> tuple:
    return (path,) if isinstance(path, str) else tuple(path)


def _variant_path(path: Path) -> str:
    # Bracket steps keep dots inside key names literal.
    return "$" + "".join('["' + s.replace('"', '\\"') + '"]' for s in _steps(path))


def _number_pattern(path: Path) -> str:
    """Regex whose group 1 is the number stored under the last step of ``path``, as written."""
    key = re.escape(_steps(path)[-1])
    return r'"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'


def _written(raw: str, value: str, path: Path) -> str:
    """SQL of a number's text as written.

    The key name can occur at several places of a document, so only a text
    that has the parsed value counts; NULL if there is none.
    """
    return (f"get(filter(regexp_extract_all({raw}, r'{_number_pattern(path)}', 1), "
            f"x -> try_cast(x AS DOUBLE) = try_variant_get({value}, '$', 'double')), 0)")


def _sql_text(v: str, path: Path) -> str:
    """SQL of one value's text under the module rules (``v`` names a VARIANT column)."""
    kind = f"schema_of_variant({v})"
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"WHEN {kind} LIKE 'ARRAY%' OR {kind} LIKE 'OBJECT%' THEN NULL "
            f"WHEN {kind} LIKE 'DECIMAL%' OR {kind} IN ('DOUBLE', 'FLOAT') "
            f"THEN coalesce({_written('_raw', v, path)}, {text}) "
            f"ELSE nullif({text}, '') END")


def flatten_json(df: DataFrame, raw_col: str, fields: dict[str, Path], keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``{name: path}`` read from the JSON text in ``raw_col``, plus ``keep``.

    Three projections: parse once, look each field up once, then turn each
    value into text.  Keeping the steps apart stops Catalyst from inlining the
    shared parse and lookups into every use, and writing them as SQL text
    builds a wide document's expressions in one call instead of thousands.
    """
    names = list(fields)
    kept = [f"`{k}`" for k in keep]
    parsed = df.select(F.col(raw_col).alias("_raw"), F.try_parse_json(raw_col).alias("_doc"), *keep)
    looked = parsed.selectExpr("_raw", *kept, *[
        f"try_variant_get(_doc, '{_variant_path(fields[n])}', 'variant') AS _v{i}" for i, n in enumerate(names)])
    return looked.selectExpr(*[f"{_sql_text(f'_v{i}', fields[n])} AS `{n}`" for i, n in enumerate(names)], *kept)
