"""Column expressions that parse raw text: sensor lines and chat lines.

All of them are built-in Spark expressions, so parsing stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# An optional sign followed by ASCII digits: the accepted form of a numeric field.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Fields of a space-separated line: trailing spaces dropped, split on every single space.

    Leading or doubled spaces give empty fields, as a plain split on one space does.
    """
    return F.split(F.rtrim(line), " ", -1)


def tokens(line: Column) -> Column:
    """Tokens of a chat line, by the feed's single-space rule.

    Trailing spaces are dropped, then the line is split on each U+0020. An empty line
    gives one empty token, a line of only spaces gives none, and leading or doubled
    spaces give empty tokens. Nothing else is trimmed or folded.
    """
    return (F.when(line == "", F.array(F.lit("")))
            .when(F.rtrim(line) == "", F.array().cast("array<string>"))
            .otherwise(split_fields(line)))


def reading_fields(line: Column) -> dict[str, Column]:
    """Parsed parts of a sensor line ``id ts vc``, and whether the line is valid.

    Valid lines have at least three fields; the second is an optional sign and ASCII
    digits within signed 64 bits (``ts``), the third the same within signed 32 bits
    (``vc``). Fields after the third are ignored.
    """
    parts = split_fields(line)
    f1, f2, f3 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts = F.when(f2.rlike(SIGNED_DIGITS), f2.try_cast("bigint"))
    vc = F.when(f3.rlike(SIGNED_DIGITS), f3.try_cast("int"))
    valid = (F.size(parts) >= 3) & ts.isNotNull() & vc.isNotNull()
    return {"id": f1, "ts": ts, "vc": vc, "valid": F.coalesce(valid, F.lit(False))}


def with_reading(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``valid`` columns parsed from column ``line``."""
    parsed = reading_fields(F.col(line))
    return df.withColumns(parsed)


def readings(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Valid readings of a sensor feed: ``keep`` columns, then ``id``, ``ts``, ``vc``."""
    return (with_reading(df, line).where(F.col("valid"))
            .select(*keep, "id", "ts", "vc"))


def quarantine(df: DataFrame, line: str = "line") -> DataFrame:
    """The feed's rows whose line is not a valid reading, unchanged."""
    return with_reading(df, line).where(~F.col("valid")).select(*df.columns)


def strict_readings(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Valid readings; the job fails at the first malformed line instead of skipping it."""
    parsed = with_reading(df, line)
    guard = F.when(~F.col("valid"),
                   F.raise_error(F.concat(F.lit("malformed sensor line: "), F.col(line).substr(1, 200))))
    return parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True))).select(*keep, "id", "ts", "vc")


_DIGITS = re.compile(r"[+-]?[0-9]+")
_INT64 = (-(1 << 63), (1 << 63) - 1)
_INT32 = (-(1 << 31), (1 << 31) - 1)


def _number(text, bounds):
    if not isinstance(text, str) or _DIGITS.fullmatch(text) is None:
        return None
    value = int(text)
    return value if bounds[0] <= value <= bounds[1] else None


def parse_reading_text(line: str) -> tuple[str, int, int] | None:
    """The same rule as :func:`reading_fields`, for one line in Python user code."""
    if line is None:
        return None
    parts = line.rstrip(" ").split(" ")
    if len(parts) < 3:
        return None
    ts, vc = _number(parts[1], _INT64), _number(parts[2], _INT32)
    if ts is None or vc is None:
        return None
    return parts[0], ts, vc


def parse_reading_batch(batch: pd.DataFrame, line: str = "line") -> pd.DataFrame:
    """Valid readings of a pandas batch of sensor lines: ``log_offset, id, ts, vc``."""
    parsed = batch[line].map(parse_reading_text)
    ok = parsed.notna()
    good = parsed[ok]
    return pd.DataFrame({
        "log_offset": batch.loc[ok, "log_offset"].astype("int64").to_numpy(),
        "id": [p[0] for p in good],
        "ts": pd.array([p[1] for p in good], dtype="int64"),
        "vc": pd.array([p[2] for p in good], dtype="int32"),
    })


_INTEGRAL = {"bigint", "int", "smallint", "tinyint"}


def record_fields(line: Column, schema: StructType, delimiter: str = ",") -> dict[str, Column]:
    """Typed fields of a delimited record line, by position, and whether it is valid.

    Trailing delimiters are dropped (as Java's ``split`` drops trailing empty fields),
    then the line is split on every delimiter. A line is valid when it has at least as
    many fields as the schema and every integral field is an optional sign and ASCII
    digits within its type's range; string fields are taken as they are; later fields
    are ignored.
    """
    esc = re.escape(delimiter)
    parts = F.split(F.regexp_replace(line, f"({esc})+$", ""), esc, -1)
    out, checks = {}, [F.size(parts) >= len(schema.fields)]
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        kind = field.dataType.simpleString()
        if kind in _INTEGRAL:
            value = F.when(raw.rlike(SIGNED_DIGITS), raw.try_cast(kind))
            checks.append(value.isNotNull())
        elif kind == "string":
            value = raw
        else:
            value = raw.try_cast(kind)
            checks.append(value.isNotNull())
        out[field.name] = value
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    out["valid"] = F.coalesce(valid, F.lit(False))
    return out


def parse_records(lines: DataFrame, schema: StructType, delimiter: str = ",", line: str = "line",
                  keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """A typed table from a table of record lines: ``keep`` columns then the schema's.

    Malformed lines are dropped, or, with ``strict``, fail the job at the first one.
    Use :func:`record_fields` directly to route malformed lines to a quarantine table.
    """
    parsed = lines.withColumns({f"_p_{k}": v for k, v in record_fields(F.col(line), schema, delimiter).items()})
    if strict:
        guard = F.when(~F.col("_p_valid"),
                       F.raise_error(F.concat(F.lit("malformed record: "), F.col(line).substr(1, 200))))
        parsed = parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    else:
        parsed = parsed.where(F.col("_p_valid"))
    return parsed.select(*keep, *[F.col(f"_p_{f.name}").alias(f.name) for f in schema.fields])
