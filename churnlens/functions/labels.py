"""Display labels for risk bands, genders and unknown values in reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.schemas import UNKNOWN


def _lookup_label(code: Column, labels: Mapping[str, str], fallback: Column) -> Column:
    return F.coalesce(
        F.try_element_at(collection_literal(dict(labels), "map<string,string>"), code),
        fallback,
    )


@dataclass(frozen=True)
class DisplayLabels:
    """Display labels for a report. Pass a custom instance to use another language."""

    bands: Mapping[str, str] = field(
        default_factory=lambda: {
            "high": "High risk",
            "medium": "Watch",
            "low": "Stable",
        }
    )
    genders: Mapping[str, str] = field(
        default_factory=lambda: {"male": "Male", "female": "Female"}
    )
    unknown: str = "Not known"
    unbanded: str = "Not classified"

    def band(self, band: Column) -> Column:
        """Return the display label for a risk band."""
        return _lookup_label(F.lower(band), self.bands, F.lit(self.unbanded))

    def category(self, value: Column) -> Column:
        """Map exactly empty or ``UNKNOWN`` values to the unknown label; others are unchanged."""
        return F.when(value.isin("", UNKNOWN), self.unknown).otherwise(value)

    def exact_gender(self, value: Column) -> Column:
        """Look up a gender label by exact match; other spellings are left unchanged."""
        return _lookup_label(value, self.genders, self.category(value))

    def gender(self, value: Column) -> Column:
        """Look up a gender label, ignoring case and surrounding whitespace."""
        code = F.lower(F.regexp_replace(value, r"(?U)\A\s+|\s+\z", ""))
        return _lookup_label(
            code, {**self.genders, "": self.unknown, UNKNOWN: self.unknown}, value
        )


ENGLISH = DisplayLabels()


def shortened_id(msno: Column) -> Column:
    """Abbreviate subscriber IDs longer than 22 characters to their first 14 and last 8."""
    abbreviated = F.concat(
        F.substring(msno, 1, 14), F.lit("..."), F.substring(msno, -8, 8)
    )
    return F.when(F.length(msno) > 14 + 8, abbreviated).otherwise(msno)
