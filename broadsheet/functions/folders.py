"""Encode values as partition directory names, handling file system length limits and Spark's escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null, coalesce_unknown

# Escaping can triple a value's length, and with the column name it must still fit the usual 255-byte limit.
MAX_VALUE_BYTES = 78
DIGEST_PREFIX = "~sha256~"
# The characters that Spark escapes as %XX in a partition directory name.
_ESCAPE_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Unsafe at any length: NUL (invalid on any file system), Spark's null partition marker, and the digest prefix.
_UNSAFE_VALUE_PATTERN = rf"\x00|^__HIVE_DEFAULT_PARTITION__\z|^{DIGEST_PREFIX}"


def source_folder(source: Column) -> Column:
    """Return the directory name for a source's bronze files."""
    return coalesce_unknown(empty_to_null(F.translate(source, " ", "_")))


def safe_partition_value(value: Column) -> Column:
    """Return the value, or its digest if unsafe as a directory name. The rows must then store the original value."""
    is_unsafe = (F.octet_length(value) > MAX_VALUE_BYTES) | value.rlike(
        _UNSAFE_VALUE_PATTERN
    )
    return F.when(
        is_unsafe, F.concat(F.lit(DIGEST_PREFIX), F.sha2(value, 256))
    ).otherwise(value)


def escape_partition_value(value: Column) -> Column:
    """Escape a value the way Spark does in partition directory names."""

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(_ESCAPE_CHARS_PATTERN), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), escape_char), "")


def unescape_partition_value(name: Column) -> Column:
    """Reverse `escape_partition_value`. A name with invalid escapes is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
