"""Parse CSV content in a string column into lines, fields and typed values.

Spark's CSV parser silently repairs malformed quoting. Such files must be rejected, so records
are validated against the CSV grammar instead.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.dates import date_from_text
from churnlens.functions.numbers import (
    decimal_from_text,
    integer_from_text,
    number_from_text,
)
from churnlens.schemas import EXACT_DECIMAL

# Values treated as null in files that are read by header name.
NULL_VALUES = ("", "NA", "N/A", "None", "null")

# Types that never cause a file to be rejected: any string is valid and invalid dates become null.
UNVALIDATED_TYPES = ("string", "date")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_TYPE_PARSERS = {
    "string": lambda text: text,
    "int": integer_from_text,
    "double": number_from_text,
    EXACT_DECIMAL: decimal_from_text,
    "date": date_from_text,
}


def lines_of(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping the byte order mark and empty lines."""
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    unix_text = F.replace(without_bom.otherwise(content), F.lit("\r\n"), F.lit("\n"))
    return F.array_remove(F.split(unix_text, "\n"), "")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quoted_fields_of(line: Column) -> Column:
    """Split a record into fields, preserving quotes; null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    has_no_quotes = ~line.contains('"')
    return F.when(has_no_quotes, F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), fields
    )


def fields_of(line: Column) -> Column:
    """Split a record into unquoted fields; null if the quoting is malformed."""
    unquoted = F.transform(quoted_fields_of(line), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


@dataclass(frozen=True)
class NullRules:
    """Rules for which values parse as null, in addition to unquoted empty fields.

    Quoted empty fields are null in ``force_null`` columns. Values in ``null_words`` are null in
    every column, quoted or not.
    """

    force_null: tuple[str, ...] = ()
    null_words: tuple[str, ...] = ()

    @classmethod
    def for_all_but_the_id(cls, columns: Iterable[str]) -> "NullRules":
        """Return the default bulk load rules, where only ``msno`` can be an empty string."""
        return cls(tuple(name for name in columns if name != "msno"))

    def text_of(self, field: Column, column: Column | str) -> Column:
        """Unquote a raw field, or return null if it matches the column's null rules."""
        null_tokens = {"", *self.null_words}
        null_tokens |= {
            '"' + token.replace('"', '""') + '"' for token in self.null_words
        }
        is_forced_null = (field == '""') & F.lit(column).isin(*self.force_null)
        return F.when(
            ~field.isin(*sorted(null_tokens)) & ~is_forced_null, _unquote(field)
        )


def normalize_nulls(field: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~field.isin(*NULL_VALUES), field)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as the declared type; null if parsing fails."""
    return _TYPE_PARSERS[dtype](text)


def is_invalid_number(field: Column, dtype: Column) -> Column:
    """Check whether a field with a numeric type is missing or cannot be parsed."""
    failure_checks = [
        F.when(dtype == numeric_type, parse_field(field, numeric_type).isNull())
        for numeric_type in _TYPE_PARSERS
        if numeric_type not in UNVALIDATED_TYPES
    ]
    return F.coalesce(*failure_checks, F.lit(False))
