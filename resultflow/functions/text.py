"""Column expressions that read ';'-separated lines held as text rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Cell texts read as missing: the default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Splits at separators that lie outside double quotes.  Only used for lines that
# contain a quote, because the look-ahead rescans the rest of the line.
_QUOTE_AWARE_SPLIT = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def is_blank(line: Column) -> Column:
    """True for a line that holds nothing but white space; one that starts with a visible character needs no pattern."""
    return F.coalesce((line < "!") & line.rlike(r"^\s*$"), F.lit(True))


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'^".*"$'), stripped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into its fields.

    Fields are separated by ';'.  A field enclosed in double quotes may hold the
    separator, and a doubled quote inside it stands for one quote.  Lines without
    any quote take the plain split, which keeps long wide lines cheap.
    """
    plain = F.split(line, SEPARATOR, -1)
    quoted = F.transform(F.split(line, _QUOTE_AWARE_SPLIT, -1), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(plain)


def ends_in_digit(raw: Column) -> Column:
    """True for text whose last byte is a digit; '.' and '/' count as well."""
    return F.substring(raw.cast("binary"), -1, 1).between(F.lit(b"."), F.lit(b"9"))


def missing_to_null(raw: Column) -> Column:
    """Null for a cell whose text is one of the missing-value tokens, none of which ends in a digit."""
    return F.when(ends_in_digit(raw) | ~raw.isin(MISSING_TOKENS), raw)


def count_fields(line: Column) -> Column:
    """Number of fields of a line, without cutting lines that hold no quote."""
    separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR), F.lit("")))
    return F.when(line.contains('"'), F.size(F.split(line, _QUOTE_AWARE_SPLIT, -1))).otherwise(separators + 1)


def has_more_fields(line: Column, n: Column) -> Column:
    """Whether a line has more than ``n`` fields (1 or more); cheaper than counting them."""
    beyond = F.octet_length(F.call_function("substring_index", line, F.lit(SEPARATOR), n)) < F.octet_length(line)
    return F.when(line.contains('"'), F.size(F.split(line, _QUOTE_AWARE_SPLIT, -1)) > n).otherwise(beyond)


def field_at(line: Column, pos: Column) -> Column:
    """Text of one field of a line, as :func:`cell` gives it; the first field is found without cutting the line."""
    # Only the wanted field is freed of its quotes: a function over all of them would take Spark out of its compiled path.
    field = (F.when(line.contains('"'), _unquote(F.get(F.split(line, _QUOTE_AWARE_SPLIT, -1), pos - 1)))
             .when(pos == 1, F.substring_index(line, SEPARATOR, 1)).otherwise(F.get(F.split(line, SEPARATOR, -1), pos - 1)))
    return missing_to_null(field)


def cell(fields: Column, pos: Column) -> Column:
    """Text of the field at 1-based ``pos``; null when absent or a missing token."""
    return missing_to_null(F.get(fields, pos - 1))
