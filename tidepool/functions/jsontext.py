"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark reads single quotes and bare NaN unless told not to; neither is JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing but white space around it.

    ``from_json`` stops after the first value.  Inside an array and inside an
    object, text after that value is an error, unless it closes the bracket;
    no text closes both kinds.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT_JSON)["value"]
    whole = F.coalesce((F.size(listed) == 1) & held.isNotNull(), F.lit(False))
    return whole & F.ltrim(text).startswith("{")
