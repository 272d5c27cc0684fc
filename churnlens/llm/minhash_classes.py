"""Near-duplicate clustering: MinHash LSH finds candidate pairs and exact Jaccard verifies them.

To avoid quadratic cost on large groups of near duplicates, exact duplicates are handled separately
and each bucket is first compared only with its most central member. Only texts that remain in
different classes are then paired: directly in small buckets, and by their rarest shingles in large
ones, using a prefix filter with no false negatives (Xiao et al., WWW 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm import minhash
from churnlens.llm.batches import checkpoint_in_slices, sanitize_text
from churnlens.llm.components import connected_components
from churnlens.llm.minhash import MinHashSettings
from churnlens.session import broadcast_if_small, checkpoint_keys

CROWDED_BUCKET = 16

_SLICE_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-6


def _build_lsh_buckets(unique_docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``sketch`` and ``company`` for buckets with multiple texts.

    ``company`` is a centrality score: the total size of a text's buckets. It is highest for the
    original text in a group of near duplicates.
    """
    keys = minhash.band_keys("signature", settings)
    doc_buckets = unique_docs.select("doc_id", F.explode(keys).alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    candidate_docs = (
        doc_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("doc_id")
        .agg(F.collect_set("bucket").alias("buckets"), F.sum("count").alias("company"))
        .join(unique_docs, "doc_id")
        .withColumn("sketch", minhash.sketch("signature", settings))
        .drop("signature")
    )
    return (
        checkpoint_keys(candidate_docs)
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )


def _pair_columns() -> list[Column]:
    return [F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other")]


def _pair_with_bucket_centres(entries: DataFrame, pair_filter: Column) -> DataFrame:
    """Pair each entry ``a`` with its bucket's centre ``b``, which has the highest ``company``."""
    centre = F.max(
        F.struct("company", *entries.drop("company", "bucket").columns)
    ).alias("b")
    return (
        entries.select("bucket", F.struct("*").alias("a"))
        .join(checkpoint_keys(entries.groupBy("bucket").agg(centre)), "bucket")
        .filter((F.col("a.doc_id") != F.col("b.doc_id")) & pair_filter)
        .select(*_pair_columns())
    )


def _filter_mixed_buckets(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep multi-class buckets, adding each entry's class, bucket size and bucket's main class."""
    with_roots = entries.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    entries = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    mixed = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            F.sum("count").alias("members"),
            F.count("*").alias("classes"),
        )
        .filter(F.col("classes") > 1)
    )
    return checkpoint_keys(
        entries.join(broadcast_if_small(mixed.drop("classes")), "bucket")
    )


def _pair_across_classes(mixed: DataFrame, pair_filter: Column) -> DataFrame:
    """Pair each entry ``a`` outside its bucket's largest class with entries ``b`` of other classes.

    The join is salted by ``slice`` to spread large buckets across tasks.
    """
    num_salts = F.ceil(F.col("members") / _SLICE_ROWS)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    minority_entries = mixed.filter(F.col("root") != F.col("main_root")).select(
        "bucket", all_salts.alias("slice"), F.struct("*").alias("a")
    )
    salted_entries = mixed.select(
        "bucket",
        F.pmod(F.xxhash64("doc_id"), num_salts).alias("slice"),
        F.struct("*").alias("b"),
    )
    is_canonical_pair = (F.col("b.root") == F.col("b.main_root")) | (
        F.col("a.root") < F.col("b.root")
    )
    return (
        minority_entries.join(salted_entries, ["bucket", "slice"])
        .filter(is_canonical_pair & pair_filter)
        .select(*_pair_columns())
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, settings: MinHashSettings
) -> Column:
    return (
        overlap
        >= settings.threshold * (size + other_size - overlap) - _ROUNDING_TOLERANCE
    )


def _bucket_by_rare_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Bucket texts by rare shingles so that every pair meeting the threshold shares a bucket.

    With shingles sorted by ascending frequency, a pair's overlap is bounded by either text's suffix
    length (``remains``) from their first shared shingle. Only a prefix of rare shingles is needed.
    """
    shingles = minhash.shingle_set("text", settings).alias("shingles")
    size = F.col("size")
    doc_key = F.struct("doc_id", F.xxhash64("text")).alias("owner")
    doc_shingles = checkpoint_in_slices(texts.select(doc_key, shingles)).select(
        "owner", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket")
    )
    shingle_stats = doc_shingles.groupBy("bucket").agg(
        F.count("*").alias("uses"), F.min(size).alias("least_size")
    )
    sorted_shingles = F.sort_array(
        F.collect_set(F.struct("uses", "bucket", "least_size"))
    )
    min_match_size = F.greatest("least_size", settings.threshold * size)
    return checkpoint_keys(
        doc_shingles.join(
            checkpoint_keys(shingle_stats.filter(F.col("uses") > 1)), "bucket"
        )
        .groupBy("owner", size)
        .agg(sorted_shingles.alias("shared"), (F.sum("uses") / size).alias("company"))
        .select("*", F.posexplode(F.reverse("shared")).alias("after", "shingle"))
        .select(
            "owner.doc_id",
            size,
            "company",
            "shingle.*",
            (F.col("after") + 1).alias("remains"),
        )
        .filter(
            _meets_jaccard_threshold(F.col("remains"), size, min_match_size, settings)
        )
    )


def _verified(
    pairs: DataFrame, documents: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep pairs that meet the exact Jaccard threshold, shuffling only the texts they reference."""
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(ids), "doc_id", "left_semi"
    )
    return checkpoint_in_slices(
        pairs.join(texts.toDF("one", "one_text"), "one")
        .join(texts.toDF("other", "other_text"), "other")
        .filter(
            minhash.jaccard("one_text", "other_text", settings) >= settings.threshold
        )
        .select("one", "other")
    )


def _link_classes(
    members: DataFrame, documents: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the edges that connect bucket members into near-duplicate classes."""
    is_candidate = minhash.is_candidate_pair(
        F.col("a.sketch"), F.col("b.sketch"), settings
    )
    sizes = F.col("a.size"), F.col("b.size")
    can_meet_threshold = _meets_jaccard_threshold(
        F.least("a.remains", "b.remains"), *sizes, settings
    )
    initial_pairs = checkpoint_keys(
        _pair_with_bucket_centres(members, is_candidate).distinct()
    )

    def verify_new_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(
            checkpoint_keys(pairs.subtract(initial_pairs)), documents, settings
        )

    roots = connected_components(_verified(initial_pairs, documents, settings))
    mixed = _filter_mixed_buckets(members, roots)
    is_large_bucket = F.col("members") > CROWDED_BUCKET
    large_bucket_docs = broadcast_if_small(
        mixed.filter(is_large_bucket).groupBy("doc_id").count()
    )
    small_bucket_entries = mixed.filter(~is_large_bucket).join(
        large_bucket_docs, "doc_id", "left"
    )
    remaining_pairs = _pair_across_classes(
        small_bucket_entries, is_candidate & (F.isnull("a.count") | F.isnull("b.count"))
    )
    if not large_bucket_docs.isEmpty():
        prefix_entries = _bucket_by_rare_shingles(
            documents.join(large_bucket_docs, "doc_id", "left_semi"), settings
        )
        is_cross_class = F.col("a.root") != F.col("b.root")
        centre_pairs = _pair_with_bucket_centres(
            _filter_mixed_buckets(prefix_entries, roots),
            is_cross_class & can_meet_threshold,
        )
        roots = connected_components(roots.union(verify_new_pairs(centre_pairs)))
        remaining_pairs = remaining_pairs.union(
            _pair_across_classes(
                _filter_mixed_buckets(prefix_entries, roots), can_meet_threshold
            )
        )
    return roots.union(verify_new_pairs(remaining_pairs))


def text_digest(text: Column | str) -> Column:
    """Return the 128-bit digest used to detect exact duplicates."""
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def with_duplicate_classes(
    signed: DataFrame,
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Add ``class_id``, the minimum id in each connected component, to rows with signatures.

    ``signed`` holds the ``doc_id``, ``signature`` and ``text_digest`` of ``documents`` and should
    be cheap to rescan. Rows with the same id share a class, and rows with a null id get null.
    """
    valid_docs = signed.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "signature", "text_digest"
    )
    if not valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        # Texts are joined by id, so deduplicate first to avoid join fan-out.
        valid_docs = valid_docs.distinct()
        documents = documents.select("doc_id", "text").distinct()
    duplicate_digests = (
        valid_docs.groupBy("text_digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
    )
    with_originals = valid_docs.join(
        broadcast_if_small(duplicate_digests), "text_digest", "left"
    )
    is_duplicate = F.col("doc_id") > F.coalesce("original", "doc_id")
    members = _build_lsh_buckets(
        with_originals.filter(~is_duplicate).select("doc_id", "signature"), settings
    )
    duplicate_edges = with_originals.filter(is_duplicate).select("doc_id", "original")
    roots = connected_components(
        duplicate_edges.union(_link_classes(members, documents, settings))
    )

    rows = signed.drop("class_id").select(
        F.col("doc_id").alias("node"), F.struct("*").alias("row")
    )
    return rows.join(broadcast_if_small(roots), "node", "left").select(
        "row.*", F.coalesce("root", "node").alias("class_id")
    )


def near_duplicate_classes(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``signature`` and ``class_id`` (the minimum id in its class).

    Texts that are null or have no words form one class. Duplicate rows are preserved, rows with a
    null id get a null class, and empty input returns no rows.
    """
    signatures = documents.select(
        "doc_id",
        minhash.minhash_signatures("text", settings=settings)[0].alias("signature"),
        text_digest("text").alias("text_digest"),
    )
    with_classes = with_duplicate_classes(
        checkpoint_in_slices(signatures), documents, settings
    )
    return with_classes.drop("text_digest")
