"""JSON payload fields, typed by the JSON value itself.

A payload is parsed once into VARIANT fields (``from_json`` with a VARIANT
schema), so each field keeps its JSON type: a field is taken only when it has
the expected type (an integer stays an integer, ``"12"`` is not one).

The parse runs inside a one-row ``inline`` generator.  Catalyst does not push
filters on a generator's output below it, so predicates on the fields (for
example "created_at is valid") never copy the parse into a filter; each
payload is parsed exactly once, in the JVM.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
END = "_end"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, text: str | Column, names: Sequence[str], prefix: str = "_j_") -> DataFrame:
    """Add ``<prefix><name>`` VARIANT columns for JSON fields and ``<prefix>is_object``.

    ``is_object`` is true when the text is exactly one JSON object (white
    space around it allowed); fields of other texts are null.  The parser ignores what follows
    the first value, so the text is parsed as the first of two array elements, and
    the second must be there.
    """
    t = F.col(text) if isinstance(text, str) else text
    schema = f"array<struct<{', '.join(f'`{n}`: variant' for n in names)}, `{END}`: int>>"
    ended = F.from_json(F.concat(F.lit("["), t, F.lit(f', {{"{END}": 1}}]')), schema, STRICT)
    whole = t.rlike(r"^[ \t\n\r]*\{") & (F.size("p") == 2) & (F.col("p")[1][END] == 1)
    base = df.select("*", F.inline(F.array(F.struct(ended.alias("p")))))
    is_object = F.coalesce(whole, F.lit(False))
    return base.select(*df.columns, *(F.when(is_object, F.col("p")[0][n]).alias(prefix + n) for n in names),
                       is_object.alias(f"{prefix}is_object"))


def json_integer(field: str | Column, type_name: str = "int") -> Column:
    """A VARIANT field as an integer when it is a JSON integer fitting ``type_name``, else null."""
    v = F.col(field) if isinstance(field, str) else field
    return F.when(F.schema_of_variant(v).isin(*INT_TYPES), F.try_variant_get(v, "$", type_name))


def json_string(field: str | Column) -> Column:
    """A VARIANT field as text when it is a JSON string (kept as written), else null."""
    v = F.col(field) if isinstance(field, str) else field
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def utc_timestamp(text: Column, fmt: str) -> Column:
    """Parse zone-less text as UTC, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
