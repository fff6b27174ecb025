"""Text helpers for names, encodings and fingerprints."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    sha2,
    translate,
    unhex,
)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space. Returns null if either is null."""
    return concat(first_name, lit(" "), last_name)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def fingerprint(text: Column) -> Column:
    """Return the SHA-256 digest of text or bytes, to avoid shuffling and comparing values of up to 64 KB."""
    return unhex(sha2(text.cast("binary"), 256))
