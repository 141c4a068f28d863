"""JSON parsing against a fixed schema, tolerant of malformed input and type mismatches."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

# Numbers that a JSON parser would reformat: decimals, exponents and negative zero.
_REFORMATTED_NUMBER_PATTERN = r"(?:-?\d++[.eE][-+\deE]*+|-0(?!\d))"
_OTHER_SCALAR_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|null|true|false|-?\d++)'


def parse_json_fields(column: str, schema: StructType) -> Column:
    """Parse a JSON string column into a struct. Select it as a top-level, aliased expression.

    String fields hold the content of a JSON string, a number as written, or any other value as
    compact JSON. A value of the wrong type becomes null without affecting other values. Input
    that is not exactly one JSON object yields no fields.

    Nearly all rows take the ``from_json`` fast path. That parser drops a whole array for one
    mismatched element and reformats some numbers, so such rows are reparsed as variants. The
    result is a one-row generator, which stops Spark from inlining the parser into each
    downstream filter.
    """
    # Spark's parsers ignore content after the first value, so wrap the input in an array and append
    # a sentinel (the input's hash), which is reached only if there is no trailing content.
    sentinel_sql = f"string(xxhash64({column}))"
    wrapped_sql = f"""concat('{{"items":[', {column}, ',{{"{_SENTINEL_FIELD}":', {sentinel_sql}, '}}]}}')"""
    items_type = ArrayType(
        StructType([*schema.fields, StructField(_SENTINEL_FIELD, StringType())])
    )
    schema_ddl = (
        StructType()
        .add("items", items_type)
        .add(_CORRUPT_RECORD_COLUMN, StringType())
        .simpleString()
    )
    needs_fallback_sql = (
        f"quick.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"
        f" OR (({_maybe_reformatted_sql('get(quick.items, 0)', schema)}) IS TRUE"
        rf" AND {column} RLIKE r'[:,\[]\s*+{_REFORMATTED_NUMBER_PATTERN}')"
    )
    lenient_sql = _lenient_parse_sql(wrapped_sql, schema_ddl, schema)
    parse_sql = f"""transform(
        transform(
            array({_strict_parse_sql(wrapped_sql, schema_ddl)}),
            quick -> if({needs_fallback_sql}, {lenient_sql}, quick).items),
        items -> if(get(items, 1).{_SENTINEL_FIELD} = {sentinel_sql}, get(items, 0), NULL))"""
    return F.explode(F.expr(parse_sql))


def _strict_parse_sql(json_sql: str, schema_ddl: str) -> str:
    """Build SQL that parses strict JSON and captures the raw text of corrupt records."""
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({json_sql}, '{schema_ddl}', map({options_sql}))"


def _lenient_parse_sql(json_sql: str, schema_ddl: str, schema: StructType) -> str:
    """Build SQL that parses JSON via a variant, quoting numbers to preserve their formatting."""
    string_fields, array_fields = (
        "|".join(_field_names_of_type(schema, data_type)) or "(?!)"
        for data_type in (StringType(), ArrayType(StringType()))
    )
    field_prefix = rf'"(?:{string_fields})"\s*+:'
    array_prefix = rf'(?:"(?:{array_fields})"\s*+:\s*+\[|\G(?!\A)\s*+,)(?:\s*+(?!-0\b){_OTHER_SCALAR_PATTERN}\s*+,)*+'
    for prefix in (field_prefix, array_prefix):
        json_sql = rf"""regexp_replace({json_sql}, r'({prefix}\s*+)({_REFORMATTED_NUMBER_PATTERN})', '$1"$2"')"""
    return f"try_variant_get(try_parse_json({json_sql}), '$', '{schema_ddl}')"


def _field_names_of_type(data_type: DataType, target_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_names_of_type(data_type.elementType, target_type)
    elif isinstance(data_type, StructType):
        for field in data_type:
            if field.dataType == target_type:
                yield field.name
            yield from _field_names_of_type(field.dataType, target_type)


def _maybe_reformatted_sql(value_sql: str, data_type: DataType) -> str:
    """Build a cheap SQL predicate for strings that may be numbers reformatted by the parser."""
    if isinstance(data_type, StringType):
        conditions_sql = f"contains({value_sql}, '.') OR {value_sql} = '0' OR contains({value_sql}, 'Infinity')"
        return f"({value_sql} < ':' AND ({conditions_sql}))"
    if isinstance(data_type, StructType):
        return " OR ".join(
            _maybe_reformatted_sql(f"{value_sql}.{f.name}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value_sql}, item -> {_maybe_reformatted_sql('item', data_type.elementType)})"
    return "false"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Uses the same sentinel check as ``parse_json_fields``, but extracts none of the object's fields.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS)

    def is_single_object(values: Column) -> Column:
        ends_with_sentinel = F.get(values, 1)["_seal"].eqNullSafe(
            sentinel.cast("string")
        )
        return F.get(values, 0).isNotNull() & ends_with_sentinel

    return F.exists(F.array(parsed), is_single_object)


def json_digest(text: Column) -> Column:
    """Hash the canonical form of a JSON string, ignoring whitespace, escaping and field order."""
    return F.unhex(F.sha2(F.coalesce(F.to_json(F.try_parse_json(text)), text), 256))


def parse_code_list(json_array: Column) -> Column:
    """Return the trimmed, non-empty strings in a JSON array, flattening one level of nesting."""

    def as_variant_array(value: Column) -> Column:
        return F.try_variant_get(value, "$", "array<variant>")

    items = as_variant_array(F.try_parse_json(json_array))
    flattened = F.flatten(
        F.transform(
            items, lambda item: F.coalesce(as_variant_array(item), F.array(item))
        )
    )
    strings = F.filter(flattened, lambda item: F.schema_of_variant(item) == "STRING")
    codes = F.array_remove(
        F.transform(strings, lambda item: F.trim(item.cast("string"))), ""
    )
    return F.coalesce(codes, F.array().cast("array<string>"))
