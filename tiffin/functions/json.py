"""Strict JSON parsing and lossless JSON serialisation.

The parsers are expensive. Apply them through ``compute_once`` if their result is used more than once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    is_variant_null,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_LOSSLESS_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRICT_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')
"""

# Spark's parsers ignore trailing content after the first value. To detect it, this sentinel is appended before
# parsing, and the input is accepted only if the sentinel immediately follows the first value.
_END_SENTINEL = "end-5d1c0f7e"

# Variants normalise numbers: 2.0 becomes 2 and 1e400 becomes infinity. Quoting them with this prefix preserves them.
_NUMBER_MARKER = "number-5d1c0f7e:"
_TEXT_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"


def quote_numbers(text: Column) -> Column:
    """Convert JSON number literals to strings with a marker prefix. Invalid JSON stays invalid."""
    return regexp_replace(
        text, _TEXT_BEFORE_NUMBER + _NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )


def unquote_numbers(text: Column) -> Column:
    """Restore the number literals quoted by `quote_numbers`."""
    return regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def as_json(value: Column) -> Column:
    """Serialise a struct or map to JSON, preserving null fields and microseconds."""
    return to_json(value, _LOSSLESS_OPTIONS)


def parse_variant(column: str) -> Column:
    """Parse JSON as a variant. Return null unless the entire input is a single valid value."""
    return F.expr(_variant_sql(column))


def parse_strictly(column: str, data_type: str) -> Column:
    """Parse JSON as ``data_type``. Return null unless the entire input is a single value matching that schema."""
    return F.expr(_strict_sql(column, data_type, in_doubt="false"))


def parse_string_fields(column: str, data_type: str, in_doubt: str = "false") -> Column:
    """Parse JSON as a ``data_type`` with string leaves, nulling only the fields that do not match the schema.

    This requires slow variant parsing, so it is only a fallback for input that `parse_strictly` rejects.
    The fast path converts unquoted fractional numbers through a double, which can lose precision. ``in_doubt``
    is a SQL predicate on the fast path's result, ``parsed``, that forces the fallback where that could matter.
    """
    fallback_sql = _let(
        "v", _variant_sql(column), _string_fields_sql("v", DataType.fromDDL(data_type))
    )
    return F.expr(
        f"coalesce({_strict_sql(column, data_type, in_doubt)}, {fallback_sql})"
    )


def json_text(variant: Column, path: str = "$") -> Column:
    """Return the value at ``path`` cast to a string, or null for a missing field or JSON null."""
    return try_variant_get(variant, path, "string")


def json_string(variant: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for other types and for numbers quoted by `quote_numbers`."""
    is_string = schema_of_variant(try_variant_get(variant, path, "variant")) == "STRING"
    return when(
        is_string & ~json_text(variant, path).startswith(_NUMBER_MARKER),
        json_text(variant, path),
    )


def json_list(variant: Column) -> Column:
    """Return a JSON array's elements, or null if the value is not an array."""
    return try_variant_get(variant, "$", "array<variant>")


def json_fields(variant: Column) -> Column:
    """Return a JSON object's fields as a map, or null if the value is not an object."""
    return try_variant_get(variant, "$", "map<string,variant>")


def json_kind(variant: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    spark_type = schema_of_variant(variant)
    return (
        when(json_list(variant).isNotNull(), "array")
        .when(json_fields(variant).isNotNull(), "object")
        .when(is_variant_null(variant), "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _variant_sql(column: str) -> str:
    parse_sql = f"""try_parse_json(concat('[', {column}, ',"{_END_SENTINEL}"]'))"""
    is_single_value = f"try_variant_get(frame, '$[1]', 'string') = '{_END_SENTINEL}'"
    return _let(
        "frame",
        parse_sql,
        f"if({is_single_value}, try_variant_get(frame, '$[0]'), NULL)",
    )


def _strict_sql(column: str, data_type: str, in_doubt: str) -> str:
    wrapped_json = (
        f"""concat('{{"entries":{{"text":', {column}, ',"{_END_SENTINEL}":null}}}}')"""
    )
    parse_sql = f"from_json({wrapped_json}, 'entries map<string, {data_type}>, error string', {_STRICT_OPTIONS})"
    is_single_value = f"frame.error IS NULL AND map_keys(frame.entries) = array('text', '{_END_SENTINEL}')"
    accepted_value = (
        f"get(filter(map_values(frame.entries), parsed -> ({in_doubt}) IS NOT TRUE), 0)"
    )
    return _let("frame", parse_sql, f"if({is_single_value}, {accepted_value}, NULL)")


def _string_fields_sql(variant: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({variant} AS array<variant>), v -> {_string_fields_sql('v', data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = {
            field.name: f"try_variant_get({variant}, '$.{field.name}')"
            for field in data_type
        }
        struct_args = ", ".join(
            f"'{name}', {_string_fields_sql(expr, data_type[name].dataType)}"
            for name, expr in field_exprs.items()
        )
        return f"if(try_cast({variant} AS map<string, variant>) IS NULL, NULL, named_struct({struct_args}))"
    # A variant renders 2.0 as 2, which would then be accepted as an integer.
    as_string = f"try_cast({variant} AS string)"
    with_fraction = f"regexp_replace({as_string}, '^-?[0-9]{{1,18}}$', '$0.0')"
    return f"if(schema_of_variant({variant}) LIKE 'DECIMAL%', {with_fraction}, {as_string})"
