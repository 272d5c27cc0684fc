"""JSON string column helpers for feature documents and request bodies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numbers import number_from_text
from churnlens.schemas import FEATURES, NUMERIC_FEATURES, to_ddl

# Variant types for JSON strings and integers; integers wider than 64 bits parse as decimals.
_CATEGORY_TYPE_PATTERN = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"

_SENTINEL_FIELD = "end of text"

# Fast path: nearly all request bodies match this pattern and can skip JSON parsing.
_SIMPLE_BODY_PATTERN = r'\A\{"msno": ?"([^"\\\x00-\x1f]*+)"\}\z'


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinel(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse JSON wrapped in an array that ends with a sentinel object holding the input's hash.

    ``from_json`` ignores trailing content after the first value. Wrapping the input in an array
    prevents this, and input that closes the array early cannot also contain its own hash.
    """
    return F.from_json(
        F.concat(
            F.lit("["),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":"'),
            _sentinel_hash(text),
            F.lit('"}]'),
        ),
        f"array<struct<{to_ddl({**field_types, _SENTINEL_FIELD: 'string'})}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def _extract_single_object(values: Column, text: Column) -> Column:
    return F.when(
        F.get(values, 1)[_SENTINEL_FIELD] == _sentinel_hash(text), F.get(values, 0)
    )


def _parse_category_code(member: Column) -> Column:
    return F.when(
        F.schema_of_variant(member).rlike(_CATEGORY_TYPE_PATTERN), member.cast("string")
    )


def parse_feature_json(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the ``features`` JSON column with one column per feature, null where missing.

    Numeric features accept finite numbers or their string form. Categorical features accept
    strings, or integers cast to strings. Only exact top-level key matches are used.
    """
    field_types = {
        name: "string" if name in NUMERIC_FEATURES else "variant" for name in features
    }
    parsers = {"string": number_from_text, "variant": _parse_category_code}
    document = F.col("features")
    # Use one projection per step so each document is parsed once, however often it is referenced.
    return (
        df.withColumn("_values", _parse_with_sentinel(document, field_types))
        .withColumn("features", _extract_single_object(F.col("_values"), document))
        .withColumns(
            {
                name: parsers[dtype](document[name])
                for name, dtype in field_types.items()
            }
        )
        .drop("features", "_values")
    )


def features_to_json() -> Column:
    """Serialize a row's features as a JSON object."""
    return F.to_json(F.struct(*FEATURES), {"ignoreNullFields": "false"})


def requested_subscriber(body: Column) -> Column:
    """Extract the top-level ``msno`` from a request body; null if missing or not a string."""
    msno = _extract_single_object(
        _parse_with_sentinel(body, {"msno": "variant"}), body
    )["msno"]
    return F.when(
        body.rlike(_SIMPLE_BODY_PATTERN),
        F.regexp_extract(body, _SIMPLE_BODY_PATTERN, 1),
    ).when(F.schema_of_variant(msno) == "STRING", msno.cast("string"))
