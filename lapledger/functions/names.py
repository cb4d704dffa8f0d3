"""Name normalization for matching across differences in case, accents and whitespace."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

# Map accented Latin letters to base letters. Stroked letters have no Unicode decomposition.
_BASE_LETTERS = {"ø": "o", "ł": "l", "đ": "d"} | {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def normalize_ascii_case(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(column: str) -> Column:
    """Lowercase, strip precomposed and combining accents, and collapse and trim whitespace."""
    folded = translate(
        lower(column), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return trim(
        regexp_replace(regexp_replace(folded, r"\p{M}", ""), r"[\s\p{Z}]+", " ")
    )
