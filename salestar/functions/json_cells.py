"""Typed access to the semi-structured (JSON text) cells of the raw sales table.

Every nested cell is parsed once into a Spark ``VARIANT`` with ``try_parse_json``:
SQL NULL and text that is not valid JSON both become SQL NULL, so they yield no
elements when flattened.  Field lookups use ``try_variant_get`` so a value of the
wrong JSON type becomes NULL instead of failing the job.

Type rules for a field lookup:

* integers: JSON numbers round half away from zero (through ``decimal(38,0)``),
  numeric strings such as ``"123"`` are read as numbers;
* doubles: JSON numbers or numeric strings, unrounded;
* strings: text as is; any other JSON value gives its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell shapes reported by the nested-cell profile.
SHAPE_SQL_NULL = "sql_null"
SHAPE_INVALID = "invalid"
SHAPE_JSON_NULL = "json_null"
SHAPE_EMPTY_ARRAY = "empty_array"
SHAPE_ARRAY = "array"
SHAPE_OBJECT = "object"
SHAPE_SCALAR = "scalar"

# White space that JSON allows around values.
JSON_SPACE = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(field: str) -> str:
    return f"$['{field}']"


def _sealed(cell: Column, seal: Column) -> Column:
    """The cell parsed as the first item of an array, before the number ``seal``."""
    return F.try_parse_json(F.concat(F.lit("["), cell, F.lit(","), seal.cast("string"), F.lit("]")))


def parse_cell(cell: Column | str) -> Column:
    """JSON text to VARIANT; NULL for SQL NULL and for invalid JSON.

    The parser stops after the first JSON value and ignores what follows.  The cell is
    therefore parsed inside an array, before a number that depends on the cell: only if
    the cell is one JSON value and nothing else does that number come second.
    """
    c = _col(cell)
    seal = F.xxhash64(c)

    def opened(s: Column) -> Column:
        return F.when(F.try_variant_get(s["cell"], "$[1]", "bigint") == s["seal"], F.try_variant_get(s["cell"], "$[0]", "variant"))

    # In an array, so that the cell is parsed once for both lookups.
    return F.transform(F.array(F.struct(seal.alias("seal"), _sealed(c, seal).alias("cell"))), opened)[0]


def json_int(value: Column | str, field: str) -> Column:
    """Integer field of a JSON object: numbers round half away from zero, numeric strings are read."""
    return F.try_variant_get(_col(value), _path(field), "decimal(38,0)").try_cast("bigint")


def json_float(value: Column | str, field: str) -> Column:
    """Double field of a JSON object (numbers or numeric strings), unrounded."""
    return F.try_variant_get(_col(value), _path(field), "double")


def json_string(value: Column | str, field: str) -> Column:
    """Text field of a JSON object: strings unquoted, any other JSON value as its JSON text."""
    return F.try_variant_get(_col(value), _path(field), "string")


EXTRACTORS = {"int": json_int, "float": json_float, "string": json_string}


def is_valid_json(cell: Column | str) -> Column:
    """True when a non-NULL cell holds valid JSON text (NULL for a NULL cell)."""
    c = _col(cell)
    return F.when(c.isNotNull(), parse_cell(c).isNotNull())


def cell_shape(cell: Column | str) -> Column:
    """Classify a JSON text cell; surrounding whitespace does not matter.

    The cell is parsed once, to see that it is valid.  The first characters of valid JSON tell the rest.
    """
    c = _col(cell)
    seal = F.xxhash64(c)
    valid = F.coalesce(F.try_variant_get(_sealed(c, seal), "$[1]", "bigint") == seal, F.lit(False))
    text = F.ltrim(c, F.lit(JSON_SPACE))
    inside = F.ltrim(F.substr(text, F.lit(2)), F.lit(JSON_SPACE))
    return (
        F.when(c.isNull(), F.lit(SHAPE_SQL_NULL))
        .when(~valid, F.lit(SHAPE_INVALID))
        .when(text.startswith("["),
              F.when(inside.startswith("]"), F.lit(SHAPE_EMPTY_ARRAY)).otherwise(F.lit(SHAPE_ARRAY)))
        .when(text.startswith("{"), F.lit(SHAPE_OBJECT))
        .when(text.startswith("n"), F.lit(SHAPE_JSON_NULL))
        .otherwise(F.lit(SHAPE_SCALAR))
    )
