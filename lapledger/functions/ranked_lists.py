"""Build and convert the three representations of a ranked list.

The *dense* form is an array indexed by position, with null for unoccupied positions. The *encoded*
form, used for storage, is that array as JSON. Gaps take up space in both. The *sparse* form holds
only the entries, each with its `position`, so its size does not depend on the position values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_entries,
    regexp_substr,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from lapledger.functions.json_arrays import parse_object_array

LIST_COLUMNS = ("quali_positions", "race_positions")
ID_FIELDS = ("driver_id", "constructor_id")
# A meeting has two lists, so each may use half of Spark's 2 GiB row size limit.
MAX_LIST_BYTES = 2**30

_NULL_ENTRY = "null,"
_SLOT_BYTES = 8
# Upper bound on the encoded size of an entry with two 64-bit ids, including its comma.
_MAX_ENTRY_BYTES = 80


def collect_entries(condition: Column) -> Column:
    """Aggregate the rows of a group that match `condition` into a sparse list.

    Positions must be distinct, which bounds the group size by the number of entrants. Rows with a
    null position are skipped.
    """
    entry = struct(col("position").cast("long").alias("position"), *ID_FIELDS)
    return sort_array(collect_list(when(condition & isnotnull("position"), entry)))


def encoded_size_bytes(column: str) -> Column:
    """Compute the encoded size of a sparse list without materializing its null padding."""
    entry_bytes = aggregate(
        column, lit(0), lambda acc, x: acc + length(_entry_to_json(x))
    )
    count = size(column)
    last_pos = _last_position(column)
    return (
        len("[]")
        + entry_bytes
        + greatest(count - 1, lit(0))
        + (last_pos - count) * len(_NULL_ENTRY)
    )


def fits_size_limit(column: str) -> Column:
    """Return whether a sparse list encodes within `MAX_LIST_BYTES`. Short lists skip sizing."""
    is_short = _last_position(column) <= MAX_LIST_BYTES // _MAX_ENTRY_BYTES
    return is_short | (encoded_size_bytes(column) <= MAX_LIST_BYTES)


def encode_entries(column: str) -> Column:
    """Encode a sparse list as dense JSON, or return null if it would exceed `MAX_LIST_BYTES`."""

    def encode_padded_entry(entry: Column, index: Column) -> Column:
        gap_size = (
            entry["position"] - zeroifnull(get(column, index - 1)["position"]) - 1
        )
        return concat(
            repeat(lit(_NULL_ENTRY), gap_size.cast("int")), _entry_to_json(entry)
        )

    elements = array_join(transform(column, encode_padded_entry), ",")
    return when(fits_size_limit(column), concat(lit("["), elements, lit("]")))


def collect_ranked(position: Column, number: Column) -> Column:
    """Aggregate a group into a dense list of numbers, ending at the last occupied position.

    Positions must be distinct. Rows with a null position are skipped, and a group with no positions
    yields an empty list. Returns null if the list would exceed `MAX_LIST_BYTES`.
    """
    by_position = map_from_entries(
        collect_list(when(position.isNotNull(), struct(position, number)))
    )
    positions = coalesce(sequence(lit(1), F.max(position)), array())
    dense = transform(
        array(by_position), lambda lookup: transform(positions, lambda pos: lookup[pos])
    )
    return when(zeroifnull(F.max(position)) <= MAX_LIST_BYTES // _SLOT_BYTES, dense[0])


def encode_list(dense_list: Column) -> Column:
    """Encode a dense list as JSON, writing gaps as `null` and omitting null id fields."""
    return to_json(dense_list, {"ignoreNullFields": "true"})


def decode_list(column: str) -> Column:
    """Decode a JSON list into an array of id pairs, or null if malformed. Accepts quoted ids."""
    return parse_object_array(column, _id_fields_ddl("bigint"), _parse_entry)


def _last_position(column: str) -> Column:
    return zeroifnull(try_element_at(column, lit(-1))["position"])


def _entry_to_json(entry: Column) -> Column:
    fields = [
        concat(lit(f'"{field}":'), entry[field].cast("string")) for field in ID_FIELDS
    ]
    return concat(lit("{"), concat_ws(",", *fields), lit("}"))


def _id_fields_ddl(data_type: str) -> str:
    return ", ".join(f"{field} {data_type}" for field in ID_FIELDS)


def _parse_entry(element: Column) -> Column:
    entry = from_json(element, _id_fields_ddl("string"))
    ids = [
        regexp_substr(entry[field], lit(r"\A-?[0-9]+\z")).try_cast("long").alias(field)
        for field in ID_FIELDS
    ]
    return struct(*ids)
