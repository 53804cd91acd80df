"""Change codes: labels and retract flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_label(op: Column | str) -> Column:
    """``UPDATE`` for ``-U``/``+U``, ``DELETE`` for ``-D``, ``INSERT`` for anything else, even null."""
    c = F.col(op) if isinstance(op, str) else op
    return (
        F.when(c.isin("-U", "+U"), F.lit("UPDATE"))
        .when(c == F.lit("-D"), F.lit("DELETE"))
        .otherwise(F.lit("INSERT"))
    )


def is_add(op: Column | str) -> Column:
    """Retract flag: false for ``-U`` and ``-D``, true for every other code (null included)."""
    c = F.col(op) if isinstance(op, str) else op
    return ~F.coalesce(c.isin("-U", "-D"), F.lit(False))
