"""Literal columns of nested types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark's JSON functions truncate timestamps to milliseconds by default.
LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def typed_literal(value: object, data_type: DataType | str) -> Column:
    """Build a literal from lists and dicts via JSON, avoiding `F.lit`'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, LOSSLESS_JSON_OPTIONS)
