"""JSON payloads of rows: compact objects, members in column order, nulls omitted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_payload(columns: list[str]) -> Column:
    """Compact JSON text of the given columns, in that order (``to_json`` of a struct)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
