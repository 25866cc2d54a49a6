"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.network import strip_space


def failed_status(status: Column) -> Column:
    """Lenient failure test: status trimmed equals 'failed', ignoring case."""
    return F.coalesce(F.lower(strip_space(status)) == F.lit("failed"), F.lit(False))


def utf8_length(text: Column) -> Column:
    """Number of bytes of the text in UTF-8."""
    return F.octet_length(text).cast("long")
