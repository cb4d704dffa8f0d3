"""Strict parsing of JSON arrays stored in string columns."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    replace,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_ENVELOPE_KEY = f"k{secrets.token_hex(16)}"


def _parse_array_strict(text: Column, element_type: str) -> Column:
    """Parse a JSON array, returning null if any part is malformed or does not match the schema.

    `from_json` ignores trailing text and accepts a single object as an array. Wrapping the input
    in an envelope prevents both. Input that closes the envelope early loses the trailing key,
    which is random and cannot be forged. Input that closes and reopens it leaves an extra key.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_ENVELOPE_KEY}":{{"arrays":['),
            text,
            lit(f'],"{_ENVELOPE_KEY}":[]}}}}'),
        ),
        f"{_ENVELOPE_KEY} map<string, array<array<{element_type}>>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        keys_match = map_keys(parsed[_ENVELOPE_KEY]) == lit(["arrays", _ENVELOPE_KEY])
        arrays = parsed[_ENVELOPE_KEY]["arrays"]
        return when(
            keys_match & parsed.fault.isNull() & (array_size(arrays) == 1), arrays[0]
        )

    # Bind the envelope to a lambda variable so it is parsed once instead of once per reference.
    return transform(array(envelope), unwrap)[0]


def array_length(column: str) -> Column:
    """Return the array length, or null if the text is not a single valid JSON array."""
    return array_size(_parse_array_strict(col(column), "string"))


def count_null_elements(column: str) -> Column:
    """Count the JSON nulls in the array, or return null if it is malformed."""
    elements = _parse_array_strict(col(column), "string")
    return array_size(F.filter(elements, lambda element: element.isNull()))


def parse_object_array(
    column: str, fields_ddl: str, parse_object: Callable[[Column], Column] | None = None
) -> Column:
    """Parse an array of `fields_ddl` structs; null if the text is not a single valid JSON array.

    Non-object elements become null at the same index, and fields of the wrong type become null.
    Only arrays with such mismatches use the slower per-element fallback, where `parse_object`, if
    provided, converts each object's JSON text to the struct.
    """
    text = col(column)
    struct_type = f"struct<{fields_ddl}>"
    parse_object = parse_object or (lambda element: from_json(element, struct_type))
    # When elements are parsed as strings, a string starting with a brace looks like an object.
    # Distinguish them using a second copy in which such strings are prefixed with a space.
    marked_text = replace(text, lit('"{'), lit('" {'))
    per_element_fallback = zip_with(
        _parse_array_strict(text, "string"),
        _parse_array_strict(marked_text, "string"),
        lambda element, marked: when(marked.startswith("{"), parse_object(element)),
    )
    return coalesce(_parse_array_strict(text, struct_type), per_element_fallback)
