"""Complex-type literals that ``F.lit`` does not support."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of ``data_type`` from nested lists and dictionaries, which may be empty."""
    return from_json(lit(json.dumps(value)), data_type)
