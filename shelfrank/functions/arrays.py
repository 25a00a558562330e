"""Helpers for collection literals and arrays of product ids."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed array or map literal. Sends it to the JVM in one call, whereas ``lit`` makes one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def product_array(product_ids: list[str | None]) -> Column:
    """Build an array literal of product ids, which may be empty."""
    return typed_literal(product_ids, "array<string>")


def coalesce_to_empty_array(products: Column | str) -> Column:
    """Replace a null array of product ids, such as from an unmatched join, with an empty array."""
    return coalesce(products, product_array([]))
