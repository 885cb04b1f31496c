"""Literal columns built from small Python collections."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or a string-keyed dict to a literal of the given SQL type.

    ``F.lit`` makes several JVM calls per element and cannot infer the type of an empty list.
    """
    return from_json(lit(json.dumps(value)), data_type)
