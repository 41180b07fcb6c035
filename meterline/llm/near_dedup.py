"""Cluster near-duplicate documents with MinHash LSH, avoiding all-pairs comparisons within a bucket.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Build a star graph per bucket by pairing each member only with the most central one. A document therefore has at
   most one candidate per band, regardless of bucket size. Verify the candidates against the full shingle sets.
3. Recover pairs that are similar to each other but not to the star's centre. This only affects clusters that share
   a bucket and were not merged, which are resolved exactly with prefix and positional filtering (Xiao, Wang, Lin
   and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008). A small bitmap filter inside the
   join prunes the remaining candidates, so the join only emits pairs near the threshold.

There are no false positives, and a match is missed only if the two documents share no bucket; see `MinHash`.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    least,
    max_by,
    row_number,
    struct,
    when,
)

from meterline.llm.clusters import smallest_reachable
from meterline.llm.frames import filter_by_ids
from meterline.llm.minhash import MinHash, difference_lower_bound, parity_bitmap
from meterline.scratch import materialize

THRESHOLD = 0.8


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = THRESHOLD,
    stars_only: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept` for each row.

    Two documents match if their Jaccard similarity is at least `threshold`, and clusters are the connected
    components of the matches. Rows with no words or a null id never match and are always kept. Each id is assumed
    to identify one document; duplicate rows each appear in the output. Other columns are ignored.

    Bitmap filtering is quadratic in the size of a group of texts whose pairwise similarities are all just below the
    threshold, such as pages from one template. `stars_only` skips that step, losing the matches the star graphs miss.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        docs.select("doc_id", minhash.sketch(col("text")).alias("set")).select(
            "doc_id", "set.*"
        )
    )
    digest_groups = sketches.filter(
        (col("size") > 0) & col("doc_id").isNotNull()
    ).groupBy("digest")
    representatives = materialize(
        digest_groups.agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
    )

    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    components = _find_components(
        docs, representatives, minhash, threshold_ratio, stars_only
    )
    components_by_digest = representatives.join(components, "doc_id", "left").select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return sketches.join(components_by_digest, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = THRESHOLD,
    stars_only: bool = False,
) -> DataFrame:
    """Return the full rows kept by `mark_near_duplicates`: one per cluster, even if that row is duplicated."""
    marked = mark_near_duplicates(docs, minhash, threshold, stars_only).filter(
        col("doc_id").isNotNull()
    )
    status_by_id = marked.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize(status_by_id.filter(~col("kept") | (col("rows") > 1)))
    unaffected_docs = filter_by_ids(docs, affected.select("doc_id"), "anti")
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(docs, duplicate_ids, "semi").dropDuplicates(["doc_id"])
    )


def _find_components(
    docs: DataFrame,
    representatives: DataFrame,
    minhash: MinHash,
    threshold: Fraction,
    stars_only: bool,
) -> DataFrame:
    """Return the `component_id` of each representative that has at least one match.

    Aggregates are materialized before being joined back, because adaptive query execution only splits a skewed
    bucket, centre or shingle across tasks if both sides are shuffled for that join.
    """
    members = materialize(_bucket_members(representatives))
    sets = materialize(
        filter_by_ids(docs, members.select("doc_id"), "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select("doc_id", minhash.shingles(col("text")).alias("shingles"))
    )
    star_edges = materialize(_compare(_star_edges(members), sets, threshold))
    components = smallest_reachable(star_edges.filter("linked"))

    if (
        stars_only
        or (
            unresolved := materialize(
                _find_unresolved_documents(star_edges, components)
            )
        ).isEmpty()
    ):
        return components
    prefixes = materialize(
        _build_prefix_index(sets.join(unresolved, "doc_id"), threshold)
    )
    candidate_sets = filter_by_ids(
        sets, materialize(prefixes.select("doc_id").distinct()), "semi"
    )
    bitmaps = materialize(
        candidate_sets.select("doc_id", parity_bitmap("shingles").alias("bitmap"))
    )
    pairs = materialize(_cross_component_candidates(prefixes, bitmaps, threshold))
    missed_edges = materialize(
        _compare(pairs, sets, threshold).filter("linked").drop("linked")
    )
    if missed_edges.isEmpty():
        return components
    return smallest_reachable(
        missed_edges.unionByName(
            components.withColumnRenamed("component_id", "other_id")
        )
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the documents that share `buckets` with others, with their total number of `neighbours` in them."""
    entries = representatives.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.sum(col("count") - 1).alias("neighbours"),
        )
    )


def _star_edges(members: DataFrame) -> DataFrame:
    """Return edges from each member to its bucket's centre, flagged `crowded` if any such bucket has 3+ members."""
    entries = members.select("doc_id", "neighbours", explode("buckets").alias("bucket"))
    centres = entries.groupBy("bucket").agg(
        max_by("doc_id", struct("neighbours", "doc_id")).alias("other_id"),
        (count("*") > 2).alias("crowded"),
    )
    return (
        entries.join(materialize(centres), "bucket")
        .filter(col("doc_id") != col("other_id"))
        .groupBy("doc_id", "other_id")
        .agg(bool_or("crowded").alias("crowded"))
    )


def _compare(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Flag each pair as `linked` if its exact Jaccard similarity meets `threshold`, using integer arithmetic."""
    overlaps = (
        pairs.join(sets, "doc_id")
        .join(sets.toDF("other_id", "other_shingles"), "other_id")
        .withColumn(
            "common",
            F.size(array_intersect("shingles", "other_shingles")).cast("bigint"),
        )
    )
    union_size = F.size("shingles") - col("common") + F.size("other_shingles")
    is_match = col("common") * threshold.denominator >= union_size * threshold.numerator
    return overlaps.select(*pairs.columns, is_match.alias("linked"))


def _find_unresolved_documents(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component_id` for components that share a bucket of 3+ members with another component."""
    component = coalesce("component_id", "doc_id")
    other_component = coalesce("other_component", "other_id")
    unresolved = materialize(
        star_edges.filter(col("crowded") & ~col("linked"))
        .join(components, "doc_id", "left")
        .join(components.toDF("other_id", "other_component"), "other_id", "left")
        .filter(component != other_component)
        .select(explode(array(component, other_component)).alias("component_id"))
        .distinct()
    )
    non_root_docs = components.filter(col("doc_id") != col("component_id")).join(
        unresolved, "component_id", "semi"
    )
    return non_root_docs.unionByName(
        unresolved.withColumn("doc_id", col("component_id"))
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a match in another component.

    Given the rarest shared shingle, the overlap is limited to it and the more frequent ones, counted in `left`. This
    gives an upper bound, `reach`, on the size of a match, and prunes documents with too many unique shingles.
    """
    sets_with_size = sets.withColumn("size", F.size("shingles"))
    entries = sets_with_size.select(
        "doc_id", "component_id", "size", explode("shingles").alias("key")
    )
    shingle_stats = entries.groupBy("key").agg(
        count("*").alias("uses"),
        (F.min("component_id") != F.max("component_id")).alias("contested"),
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("uses"), "key"))
        .cast("bigint")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = floor(col("left") * (numerator + denominator) / numerator) - col(
        "size"
    )
    return (
        entries.join(materialize(shingle_stats.filter(col("uses") > 1)), "key")
        .withColumn("left", max_overlap)
        .filter(
            col("contested")
            & (col("left") * denominator >= col("size").cast("bigint") * numerator)
        )
        .select("key", "doc_id", "component_id", "size", max_match_size.alias("reach"))
    )


def _cross_component_candidates(
    prefixes: DataFrame, bitmaps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair documents with equal-sized or smaller ones in other components, subject to both size bounds (`reach`).

    Documents are joined to per-component summaries first, so pairs within a component are never generated. Only
    distinct pairs that pass the bitmap filter are returned.
    """
    prefixes = materialize(
        prefixes.join(bitmaps, "doc_id").select(*prefixes.columns, "bitmap")
    )
    other_prefixes = prefixes.filter(col("reach") >= col("size")).toDF(
        "key",
        "other_id",
        "other_component",
        "other_size",
        "other_reach",
        "other_bitmap",
    )
    # If a component has only one document for a key, use that document as its summary.
    singleton_aggs = [
        when(count("*") == 1, first(name)).alias(name)
        for name in ("other_id", "other_bitmap")
    ]
    summaries = other_prefixes.groupBy("key", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
        *singleton_aggs,
    )
    size, other_size, (numer, denom) = (
        col("size").cast("bigint"),
        col("other_size"),
        threshold.as_integer_ratio(),
    )
    within_size_bounds = (other_size <= least("size", "reach")) & (
        size <= col("other_reach")
    )
    is_canonical_order = (other_size < size) | (col("other_id") < col("doc_id"))
    min_difference = difference_lower_bound(col("bitmap"), col("other_bitmap"))
    is_candidate = is_canonical_order & (
        min_difference * (denom + numer) <= (size + other_size) * (denom - numer)
    )
    return (
        prefixes.join(materialize(summaries), "key")
        .filter(col("component_id") != col("other_component"))
        .filter(within_size_bounds & (col("other_id").isNull() | is_candidate))
        .select(*prefixes.columns, "other_component")
        .join(other_prefixes, ["key", "other_component"])
        .filter(within_size_bounds & is_candidate)
        .select("doc_id", "other_id")
        .distinct()
    )
