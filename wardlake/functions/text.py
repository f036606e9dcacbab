"""Column expressions for names, identity numbers and free text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Matches a number in exam text, with a point or comma as the decimal separator.
NUMBER_PATTERN = "-?[0-9]+(?:[.,][0-9]+)?"


def normalize_name(column: str) -> Column:
    """Lowercase a name, strip accents and trim spaces. Null becomes an empty string.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. The UDF is nested so
    that it is serialized by value and executors do not need this package installed.
    """

    @F.arrow_udf(StringType())
    def normalize_udf(names: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(pc.fill_null(names, ""), form="NFD")
        unaccented = pc.replace_substring_regex(decomposed, r"[\x{0300}-\x{036F}]", "")
        return pc.utf8_trim(pc.utf8_lower(unaccented), " ")

    return normalize_udf(column)


def normalize_identity_number(column: str) -> Column:
    """Strip non-digits and leading zeros from an identity number. An empty result becomes null."""
    return F.expr(
        f"nullif(trim(LEADING '0' FROM regexp_replace({column}, '[^0-9]', '')), '')"
    )


def fingerprint(column: str) -> Column:
    """Return a key of at most 64 characters for comparing strings for equality.

    Long strings are replaced by their SHA-256 digest to reduce shuffle size. Strings under 64 bytes
    are kept as is; they are shorter than a digest, so they cannot collide with one.
    """
    return F.expr(f"IF(octet_length({column}) < 64, {column}, sha2({column}, 256))")


def extract_measurement(column: str) -> Column:
    """Extract the number after the first colon, accepting a decimal point or comma."""
    number = F.regexp_extract(column, rf"\A[^:]*: *({NUMBER_PATTERN})", 1)
    return F.translate(number, ",", ".").try_cast("double")


def contains_phrase(column: str, phrase: str) -> Column:
    """Check whether the column contains ``phrase`` as a literal substring, ignoring ASCII case."""
    escaped = "".join(c if c.isalnum() else f"\\{c}" for c in phrase)
    return F.col(column).rlike(f"(?i){escaped}")
