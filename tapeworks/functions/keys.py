"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hex digest of the string columns joined by ``-``, with nulls encoded as ``<null>``."""
    return md5(concat_ws("-", *(coalesce(column, lit("<null>")) for column in columns)))
