"""Parsing delivered trip-feed lines into the typed 23-column trip schema.

A delivered trip line holds 23 fields separated by ';'. A field wrapped in
double quotes may hold ';' and doubled quotes. Timestamps look like
'03/04/2019 05:15:00 PM' and numbers above 999 carry thousands commas.

Everything runs as JVM expressions inside one projection per line:
possessive regular expressions split the line quote-aware without
backtracking, even on multi-thousand-character junk lines, and typed values
come from regex-validated casts and `try_make_timestamp_ntz`. No Python runs
per line.

A line is classified by the first rule that applies:

    blank           nothing is left after removing one trailing carriage return
    unclosed_quote  a field opens a double quote that never closes
    header          the first field is exactly 'Trip ID'
    field_count     the line does not have exactly 23 fields
    missing_trip_id the first field is empty

Lines that pass every rule are trip records. Field contents that fail to parse
never reject a line: the value becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.schema import FEED_HEADER_FIRST_FIELD, LINEAGE_COLUMNS, TRIP_FIELDS

N_FIELDS = len(TRIP_FIELDS)

# One quoted field: an opening quote, then characters other than a quote or
# doubled quotes. Possessive so that a lone quote always ends the run.
_QUOTED_RUN = r'"(?:[^"]|"")*+'
# A field token, preceded by its ';' separator (the line gets a leading ';').
# A quoted token takes its closing quote and any text up to the next ';'; an
# unclosed one runs to the end of the line.
_TOKEN = ';(' + _QUOTED_RUN + '(?:"[^;]*+)?|[^;]*+)'
# A line in which every quote that opens a field also closes.
_FIELD_OK = '(?:' + _QUOTED_RUN + '"[^;]*+|(?:[^;"][^;]*+)?)'
_WELL_FORMED = '^' + _FIELD_OK + '(?:;' + _FIELD_OK + r')*+\z'

# Anchored with \z: Java's $ would also match before a final line break.
_TIMESTAMP = r'^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)\z'
_NUMBER = r'^[+-]?(?:\d{1,3}(?:,\d{3})+|\d+)?(?:\.\d*)?\z'

REASONS = ["blank", "unclosed_quote", "header", "field_count", "missing_trip_id"]


def strip_carriage_return(line: Column) -> Column:
    """Removes exactly one trailing carriage return."""
    return F.when(
        line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def split_fields(text: Column) -> Column:
    """array<string> of raw field tokens, quote-aware; always at least one."""
    return F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_TOKEN), 1)


def field_value(token: Column) -> Column:
    """The value a token stands for: quotes unwrapped, doubled quotes undone.

    Text after a closing quote is kept; an unclosed quote keeps the rest of
    the line. Empty values become NULL.
    """
    inner = F.replace(F.regexp_extract(token, '^"((?:[^"]|"")*+)', 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, '^"(?:[^"]|"")*+"([\\s\\S]*)\\z', 1)
    value = F.when(token.startswith('"'), F.concat(inner, tail)).otherwise(token)
    return F.when(value != F.lit(""), value)


def parse_timestamp(text: Column) -> Column:
    """'M/d/yyyy h:mm:ss AM|PM' as zone-free wall-clock time; NULL when the
    text does not match or names an impossible date or time. 12 AM is hour 0."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP, i).try_cast("int")

    ok = text.rlike(_TIMESTAMP)
    h12 = part(4)
    hour = (h12 % F.lit(12)) + F.when(
        F.regexp_extract(text, _TIMESTAMP, 7) == F.lit("PM"), F.lit(12)
    ).otherwise(F.lit(0))
    valid = ok & h12.between(1, 12) & (part(5) < F.lit(60)) & (part(6) < F.lit(60))
    ts = F.try_make_timestamp_ntz(
        years=part(3), months=part(1), days=part(2), hours=hour, mins=part(5), secs=part(6)
    )
    return F.when(valid, ts)


def parse_number(text: Column, to: T.DataType) -> Column:
    """A signed decimal number with optional thousands commas; NULL otherwise."""
    ok = text.rlike(_NUMBER) & text.rlike(r"\d")
    return F.when(ok, F.regexp_replace(text, ",", "").try_cast(to))


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(raw)
    return parse_number(raw, dtype)


def typed_trip_columns(values: Column, keep: Column | None = None) -> list[Column]:
    """The 23 typed trip columns bound by position from an array of values;
    missing positions are NULL and extra ones are ignored. With `keep`, rows
    where it is false get NULL in every column."""
    cols = []
    for i, (name, dtype) in enumerate(TRIP_FIELDS):
        v = typed_value(F.get(values, i), dtype)
        cols.append((v if keep is None else F.when(keep, v)).alias(name))
    return cols


def classify_rows(distinct: DataFrame) -> DataFrame:
    """Field values and rejection reason of feed lines already unique on
    (feed_file, line_no); a pure projection, usable on streams too."""
    extra = ["_copies"] if "_copies" in distinct.columns else []
    text = strip_carriage_return(F.col("line"))
    staged = distinct.select(*LINEAGE_COLUMNS, "line", *extra, text.alias("_text")).select(
        *LINEAGE_COLUMNS,
        "line",
        *extra,
        "_text",
        F.col("_text").rlike(_WELL_FORMED).alias("_closed"),
        F.transform(split_fields(F.col("_text")), field_value).alias("_values"),
    )
    first = F.get(F.col("_values"), 0)
    reason = (
        F.when(F.col("_text") == F.lit(""), F.lit("blank"))
        .when(~F.col("_closed"), F.lit("unclosed_quote"))
        .when(first == F.lit(FEED_HEADER_FIRST_FIELD), F.lit("header"))
        .when(F.size("_values") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(first.isNull(), F.lit("missing_trip_id"))
    )
    return staged.withColumn("reason", reason)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every distinct (feed_file, line_no) with its field values, the number
    of table rows that carried it (`_copies`) and the reason it is rejected,
    NULL for a trip record.

    Rows of the input that agree on (feed_file, line_no) are copies of one
    another, so grouping on all four columns keeps one row per line; with
    only grouping keys and a count, the aggregate runs as a hash aggregate
    that combines map-side.
    """
    distinct = lines.groupBy(*LINEAGE_COLUMNS, "line").agg(F.count(F.lit(1)).alias("_copies"))
    return classify_rows(distinct)


def unparsed_field_count(values: Column) -> Column:
    """Non-empty fields of a trip record whose typed value came out NULL."""
    checks = []
    for i, (_, dtype) in enumerate(TRIP_FIELDS):
        if isinstance(dtype, T.StringType):
            continue
        raw = F.get(values, i)
        checks.append(F.when(raw.isNotNull() & typed_value(raw, dtype).isNull(), 1).otherwise(0))
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return total


def accepted_trips(classified: DataFrame) -> DataFrame:
    """Typed trip rows with lineage for the accepted lines of `classify_lines`."""
    return classified.where(F.col("reason").isNull()).select(
        *typed_trip_columns(F.col("_values")), *LINEAGE_COLUMNS
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """feed_file, line_no, received_at, line, reason for rejected lines."""
    return classified.where(F.col("reason").isNotNull()).select(*LINEAGE_COLUMNS, "line", "reason")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Accepted trip records of raw feed lines, typed, with lineage."""
    return accepted_trips(classify_lines(lines))


def quarantine_feed(lines: DataFrame) -> DataFrame:
    """Rejected feed lines with the first reason each fails."""
    return rejected_lines(classify_lines(lines))


def permissive_rows(lines: DataFrame) -> DataFrame:
    """Every row of `lines` that is not blank as a typed 23-column row, nothing rejected.

    Missing fields are NULL, extra fields are ignored, an unclosed quote runs
    to the end of the line and a header line becomes a row of its words.
    """
    text = strip_carriage_return(F.col("line"))
    values = F.transform(split_fields(text), field_value)
    return (
        lines.where(text != F.lit(""))
        .select(values.alias("_values"))
        .select(*typed_trip_columns(F.col("_values")))
    )
