"""Online feature store: a key-value table with one map of string fields per subscriber."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import date_from_iso_text
from churnlens.functions.json_text import parse_feature_json
from churnlens.functions.numbers import number_from_text
from churnlens.operators.skew import lookup_join
from churnlens.operators.snapshot import deduplicate_subscribers, fill_feature_defaults
from churnlens.schemas import FEATURE_DEFAULTS, FEATURES, NUMERIC_FEATURES

KEY_PREFIX = "churn:features:"
RECORD_FIELDS = ("snapshot_date", *FEATURES)

# Maximum number of keys to push down to the store scan; more would read most pages anyway.
PUSHED_KEYS = 500

# Absolute tolerance for comparing online and offline numeric features.
SKEW_TOLERANCE = 1e-6


def encode_records(snapshot: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Encode one record per subscriber, with the date and features as strings and no label."""
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in RECORD_FIELDS
    ]
    return deduplicate_subscribers(snapshot).select(
        F.concat(F.lit(prefix), "msno").alias("store_key"),
        F.map_from_arrays(F.lit(list(RECORD_FIELDS)), F.array(*values)).alias(
            "field_values"
        ),
    )


def upsert_records(store: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records, preserving other fields and keys. ``written`` flags the upserted rows."""
    old = F.col("field_values")
    new = F.col("new_values")
    preserved_fields = F.map_filter(old, lambda name, _: ~F.map_contains_key(new, name))
    incoming = records.select("store_key", F.col("field_values").alias("new_values"))
    return store.join(incoming, "store_key", "full").select(
        "store_key",
        F.coalesce(F.map_concat(new, preserved_fields), new, old).alias("field_values"),
        new.isNotNull().alias("written"),
    )


def _get_field(name: str) -> Column:
    return F.try_element_at("field_values", F.lit(name))


def _expand_field_values(records: DataFrame) -> DataFrame:
    return records.withColumns({name: _get_field(name) for name in RECORD_FIELDS}).drop(
        "field_values"
    )


def flatten_store(store: DataFrame) -> DataFrame:
    """Flatten all records into columns, without applying defaults or filtering by key prefix."""
    return _expand_field_values(
        store.withColumn("field_count", F.size("field_values"))
    ).withColumns({name: number_from_text(F.col(name)) for name in NUMERIC_FEATURES})


def get_subscriber_records(store: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Return ``msno`` and ``field_values`` for non-empty records that match the key prefix."""
    valid_records = store.filter(
        F.col("store_key").startswith(prefix) & (F.size("field_values") > 0)
    )
    msno = F.substr("store_key", F.lit(len(prefix) + 1))
    return valid_records.select(msno.alias("msno"), "field_values")


def prune_store(
    store: DataFrame, ids: DataFrame, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Push down a key filter for ``ids``, or return the full store if there are too many."""
    non_null_ids = ids.select("msno").filter(F.col("msno").isNotNull())
    sample_size = 4 * PUSHED_KEYS
    # Sampling usually avoids a shuffle: the sample is either complete or already has too many IDs.
    sample_rows = non_null_ids.take(sample_size)
    distinct_ids = set(sample_rows)
    if len(sample_rows) == sample_size and len(distinct_ids) <= PUSHED_KEYS:
        distinct_ids = non_null_ids.distinct().take(PUSHED_KEYS + 1)
    if len(distinct_ids) > PUSHED_KEYS:
        return store
    return store.filter(
        F.col("store_key").isin([prefix + msno for (msno,) in distinct_ids])
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode ``field_values`` into typed feature columns, using the scorer's parsing rules.

    Missing or empty features get their defaults. Unparseable numeric values become null and are
    listed in ``bad_fields``.
    """

    def decode_feature(name: str) -> Column:
        text = F.col(name)
        value = number_from_text(text) if name in NUMERIC_FEATURES else text
        return F.when(text != "", value).otherwise(FEATURE_DEFAULTS[name])

    bad_fields = [F.when(F.col(name).isNull(), name) for name in NUMERIC_FEATURES]
    return (
        _expand_field_values(records)
        .withColumn("snapshot_date", date_from_iso_text(F.col("snapshot_date")))
        .withColumns({name: decode_feature(name) for name in FEATURES})
        .withColumn("bad_fields", F.array_compact(F.array(*bad_fields)))
    )


def look_up_features(ids: DataFrame, store: DataFrame) -> DataFrame:
    """Fetch features per distinct ID. Unknown IDs get ``found=False`` and no default values."""
    distinct_ids = ids.select("msno").filter(F.col("msno").isNotNull()).distinct()
    features = decode_records(get_subscriber_records(store)).withColumn(
        "found", F.lit(True)
    )
    return distinct_ids.join(features, "msno", "left").select(
        "msno", F.col("found").isNotNull().alias("found"), *RECORD_FIELDS
    )


def audit_store(store: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each subscriber's online snapshot date with their latest offline snapshot date."""
    online = get_subscriber_records(store).select(
        "msno",
        date_from_iso_text(_get_field("snapshot_date")).alias("online_date"),
        F.lit(True).alias("has_record"),
    )
    offline = history.groupBy("msno").agg(F.max("snapshot_date").alias("offline_date"))
    lag = F.datediff("offline_date", "online_date")
    status = (
        F.when(F.col("has_record").isNull(), "missing")
        .when(F.col("offline_date").isNull(), "orphan")
        .when(F.col("online_date").isNull(), "undated")
        .when(lag > 0, "stale")
        .when(lag < 0, "ahead")
        .otherwise("current")
    )
    return offline.join(online, "msno", "full").select(
        "msno",
        "offline_date",
        "online_date",
        status.alias("status"),
        lag.alias("lag_days"),
    )


def compare_with_history(store: DataFrame, history: DataFrame) -> DataFrame:
    """Count online/offline mismatches per feature for the same subscriber and snapshot date."""
    join_keys = ["msno", "snapshot_date"]
    online = decode_records(get_subscriber_records(store)).select(
        *join_keys, F.struct(*FEATURES).alias("online")
    )
    joined = lookup_join(
        history.select(*join_keys, "features"), online, join_keys, "inner"
    )

    def compare_feature(name: str) -> Column:
        online_value = F.col("online")[name]
        offline_value = F.col(name)
        if name in NUMERIC_FEATURES:
            difference = F.abs(online_value - offline_value)
            is_mismatch = difference > SKEW_TOLERANCE
        else:
            difference = F.lit(None).cast("double")
            is_mismatch = online_value != offline_value
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("pairs"),
            F.count_if(online_value.isNull()).alias("unreadable"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.max(F.when(is_mismatch, difference)).alias("max_abs_difference"),
        )

    summary = fill_feature_defaults(parse_feature_json(joined)).agg(
        F.array(*map(compare_feature, FEATURES)).alias("features")
    )
    return summary.select(F.inline("features"))
