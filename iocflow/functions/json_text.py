"""Parse and serialize JSON string columns.

Feeds and logs can contain truncated text, HTML, scalars and concatenated lines. Only a *complete
JSON object* is accepted: exactly one object and nothing else, with bare ``NaN`` allowed as a number.

``from_json`` alone can't validate this, for two reasons:

* It ignores anything after the first value. The text is therefore parsed as the first element of
  an array that ends with a sentinel, which is the second element only if the text was a single
  value. The sentinel contains a random token, so the input can't forge it.
* It continues after an error in a nested field, and reports syntax errors and type mismatches the
  same way. The few records with errors are therefore parsed again with no data fields declared.

Valid input is validated and decoded in a single pass.
"""

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    size,
    struct,
    to_json,
)

from iocflow.functions.binding import once

# JSON options that preserve null fields and full timestamp precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_VALUES = "_json_values"
_MARKER = "_end_of_json_text"
_FAULT = "_json_fault"
_RANDOM_TOKEN = secrets.token_hex(8)
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _FAULT,
}


def parse_json_object(text: str, schema_ddl: str = "") -> Column:
    """Parse column ``text`` into a struct matching ``schema_ddl``; null unless it is a complete object.

    Without a schema the text is only validated, which is faster.
    """
    struct_fields = ", ".join(filter(None, [schema_ddl, f"{_MARKER} string"]))
    return _parse_complete_json(text, f"struct<{struct_fields}>")


def extract_json_keys(text: str) -> Column:
    """Return the distinct top-level keys in column ``text``; null unless it is a complete object."""
    return array_distinct(map_keys(_parse_complete_json(text, "map<string, string>")))


def with_parsed_json(
    df: DataFrame, output_col: str, text: str, schema_ddl: str = ""
) -> DataFrame:
    """Add the ``parse_json_object`` result as ``output_col``, parsed once regardless of later use."""
    return df.withColumn(output_col, once(parse_json_object(text, schema_ddl)))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object string."""
    return to_json(struct(*columns), JSON_OPTIONS)


@cache
def _parse_complete_json(text: str, sql_type: str) -> Column:
    suffix = f',{{"{_MARKER}":"{_RANDOM_TOKEN}"}}]}}'
    wrapped = concat(lit(f'{{"{_VALUES}":['), text, lit(suffix))
    parsed = from_json(
        wrapped, f"{_VALUES} array<{sql_type}>, {_FAULT} string", _STRICT_PARSE_OPTIONS
    )
    syntax_check = from_json(
        wrapped, f"{_MARKER} string, {_FAULT} string", _STRICT_PARSE_OPTIONS
    )

    def is_complete(envelope: Column) -> Column:
        values = envelope[_VALUES]
        sentinel_is_second = (size(values) == 2) & (
            get(values, 1)[_MARKER] == _RANDOM_TOKEN
        )
        return sentinel_is_second & (
            envelope[_FAULT].isNull() | syntax_check[_FAULT].isNull()
        )

    validated = get(F.filter(array(parsed), is_complete), 0)
    return get(validated[_VALUES], 0)
