"""Near-duplicate detection using Order MinHash for candidate generation and banded alignment for verification.

Two texts are linked if at least 0.8 of the columns match when all their five-word shingles are aligned, and they share
at least half of their distinct shingles. A class is a connected component of these links. Texts that share a signature
form an LSH bucket, and bucket size is not capped:

1. Deduplicate exact copies first, regardless of their number.
2. Compare each bucket's members with a few pivots, which merges a large cluster of near duplicates in linear time.
3. In buckets that remain large (e.g. due to boilerplate), use shingle counts to prune texts that cannot link further.
4. Compare the remaining texts across classes only.

A pair is aligned only if the similarity bounds from its compact parity bitmaps allow a link.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm.alignment import EPSILON
from lineworks.llm.components import components
from lineworks.llm.corpus import (
    attach,
    join_skewed,
    with_unique_key,
    read_table,
    spread,
    stored,
    materialize_with_metrics,
    unpack_doc_struct,
)
from lineworks.llm.order_minhash import LABELLED_KMERS_TYPE, SKETCH_SCHEMA, OrderMinHash
from lineworks.llm.tasks import make_text_udf

# A multi-group bucket is large (`is_crowded`) above this size. `outsiders` counts members outside its largest group.
LARGE_BUCKET_SIZE = 256
NUM_PIVOTS = 16


def near_duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    crowd: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id, class_id, is_duplicate` for each row of `docs`. `class_id` is the minimum id in the class.

    Texts are split on whitespace and ASCII-lowercased. A text shorter than one shingle matches only its exact
    duplicates; null, empty and blank texts are duplicates of each other. Rows with a repeated or null id are treated
    as separate documents, and `is_duplicate` is false for exactly one row per class.
    """
    keyed_df = with_unique_key(docs)
    ids = keyed_df.select("key", "doc.doc_id")
    duplicates = _find_duplicates(keyed_df, minhash, crowd)
    class_ids = attach(
        ids.toDF("first", "class_id"),
        duplicates.select("first").distinct(),
        ["first"],
        "left_semi",
    )
    labelled_df = attach(
        ids, stored(attach(duplicates, stored(class_ids), ["first"])), ["key"], "left"
    )
    is_duplicate = F.col("first").isNotNull()
    class_id = F.when(is_duplicate, F.col("class_id")).otherwise(F.col("doc_id"))
    return labelled_df.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate `docs`, keeping all columns of the first row in each class. See `near_duplicate_classes`."""
    keyed_df = with_unique_key(docs)
    return unpack_doc_struct(
        attach(
            keyed_df,
            _find_duplicates(keyed_df, minhash, LARGE_BUCKET_SIZE).select("key"),
            ["key"],
            "left_anti",
        )
    )


def _find_duplicates(
    keyed_df: DataFrame, minhash: OrderMinHash, crowd: int
) -> DataFrame:
    """Return `key, first` for each duplicate row, where `first` is the key of the first row in its class."""
    texts = keyed_df.select("key", "doc.text")
    sketched_df = texts.select(
        "key", make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    )
    sketches = stored(sketched_df.select("key", "sketch.*"))

    duplicate_digests = stored(_find_duplicate_values(sketches, "digest"))
    exact_duplicates = stored(
        attach(sketches, duplicate_digests, ["digest"])
        .filter(F.col("key") != F.col("first"))
        .select("key", "first")
    )
    unique_sketches = attach(sketches, exact_duplicates, ["key"], "left_anti")
    entries = unique_sketches.select("key", F.explode("signatures").alias("bucket"))
    entries = attach(
        entries,
        stored(_find_duplicate_values(entries, "bucket").select("bucket")),
        ["bucket"],
    )
    members = stored(
        entries.join(sketches.select("key", "size", "parity"), "key").withColumn(
            "group", F.col("key")
        )
    )

    candidates = stored(
        attach(texts, members.select("key").distinct(), ["key"], "left_semi")
    )
    groups = _ClusterMerger(candidates, minhash, crowd).groups(members)
    exact_duplicates = attach(
        exact_duplicates, groups.toDF("first", "group"), ["first"], "left"
    )
    return stored(
        exact_duplicates.select(
            "key", F.coalesce("group", "first").alias("first")
        ).union(groups)
    )


def _find_duplicate_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the values of `col_name` that occur in multiple rows, each with its minimum key as `first`."""
    counts_df = df.groupBy(col_name).agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    return counts_df.filter(F.col("rows") > 1).drop("rows")


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group.

    Spark applies the limit within each partition before the shuffle, so groups can be arbitrarily large.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


class _ClusterMerger:
    """Merges groups of texts until no bucket contains a link between two groups.

    Member rows have the columns `bucket, key, size, parity, group`. A group's id is its minimum key.
    """

    def __init__(self, texts: DataFrame, minhash: OrderMinHash, crowd: int):
        self.texts = texts
        self.method = minhash
        self.crowd = crowd
        self.thresholds = {
            "total": minhash.threshold,
            "distinct": minhash.distinct_threshold,
        }
        self.groups_by_key = texts.select("key", F.col("key").alias("group"))

    def groups(self, members: DataFrame) -> DataFrame:
        """Merge linked groups and return `key, group` for every member except the first of each group."""
        # Hashing only the key gives a cluster the same pivot in most buckets, so each member is aligned about once.
        members, n_unresolved = self._after_pivots(members, 1, F.xxhash64("key"))
        for iteration in count():
            if not n_unresolved:
                break
            prev_unresolved = n_unresolved
            members, n_unresolved = self._after_pivots(
                members, NUM_PIVOTS, F.xxhash64("key", "bucket", F.lit(iteration))
            )
            # More pivot rounds are worth their cost only while each halves the unresolved members of large buckets.
            if n_unresolved > prev_unresolved / 2:
                members = self._without_loners(members)
                break
        self._link(members, stored(members.filter("outside")))
        return self.groups_by_key.filter(F.col("key") != F.col("group"))

    def _after_pivots(
        self, members: DataFrame, pivots_per_bucket: int, sort_key: Column
    ) -> tuple[DataFrame, int]:
        """Link each bucket's members to its pivots (lowest `sort_key`), then drop the fully compared pivots."""
        pivots = stored(
            _top_n_per_group(members, ["bucket"], [sort_key], pivots_per_bucket)
        )
        self._link(members, pivots)
        non_pivots = attach(
            members, pivots.select("bucket", "key"), ["bucket", "key"], "left_anti"
        )
        return self._undecided(non_pivots.select("bucket", "key", "size", "parity"))

    def _undecided(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of multi-group buckets, and how many are in a large bucket but not its largest group."""
        members = attach(members, self.groups_by_key, ["key"])
        min_size = F.struct(
            F.min("size.total").alias("total"), F.min("size.distinct").alias("distinct")
        )
        group_stats = members.groupBy("bucket", "group").agg(
            F.count("*").alias("members"), min_size.alias("size")
        )
        buckets, metrics = materialize_with_metrics(
            group_stats.groupBy("bucket")
            .agg(
                F.max(F.struct("members", "group"))["group"].alias("largest"),
                (F.sum("members") - F.max("members")).alias("outsiders"),
                (F.sum("members") > self.crowd).alias("is_crowded"),
                min_size.alias("least_size"),
            )
            .filter(F.col("outsiders") > 0),
            crowded=F.sum(F.when(F.col("is_crowded"), F.col("outsiders"))),
        )
        remaining_df = attach(members, buckets, ["bucket"]).withColumn(
            "outside", F.col("group") != F.col("largest")
        )
        return stored(remaining_df), metrics["crowded"] or 0

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members whose group shares too few k-mers with other groups to form a link.

        Applies only to buckets with more than `self.crowd` members outside their largest group.
        """
        needs_pruning = F.col("outsiders") > self.crowd
        candidates = attach(
            self.texts,
            stored(members.filter(needs_pruning).select("key", "group").distinct()),
            ["key"],
        )
        kmers = make_text_udf(self.method.labelled_kmers, LABELLED_KMERS_TYPE)("text")
        group_kmers = spread(candidates, "key").select("group", kmers.alias("kmers"))
        group_kmers = stored(group_kmers.select("group", F.inline("kmers")).distinct())
        kmer_stats = group_kmers.groupBy("kmer", "is_first").agg(
            F.count("*").alias("groups"), F.min("group").alias("group")
        )
        unshared_kmers = kmer_stats.filter(F.col("groups") == 1).select(
            "group", "is_first", F.lit(-1).alias("kmers")
        )
        distinct_delta = F.when(F.col("is_first"), F.col("kmers")).otherwise(0)
        counts = F.struct(
            F.sum("kmers").alias("total"), F.sum(distinct_delta).alias("distinct")
        )
        shared_counts = (
            unshared_kmers.union(group_kmers.select("group", "is_first", F.lit(1)))
            .groupBy("group")
            .agg(counts.alias("shared"))
        )

        def has_min_overlap(size_field: str) -> Column:
            size = F.col("size")[size_field]
            min_other_size = F.greatest(
                F.col("least_size")[size_field], size * self.thresholds[size_field]
            )
            return F.col("shared")[size_field] >= self._matches_needed(
                size_field, size + min_other_size
            )

        may_link = has_min_overlap("total") & has_min_overlap("distinct")
        return stored(
            attach(members, stored(shared_counts), ["group"], "left").filter(
                ~needs_pruning | may_link
            )
        )

    def _link(self, members: DataFrame, pivots: DataFrame) -> None:
        """Merge the groups of each same-bucket member and pivot whose texts align.

        One link is enough to merge two groups, so their other pairs are aligned only if the best candidate fails.
        """
        pivot_structs = pivots.select(
            "bucket", F.struct("key", "size", "parity", "group").alias("other")
        )
        pairs, n_pairs = _materialize_and_count(
            self._plausible(join_skewed(members, pivot_structs, ["bucket"]))
        )
        if not n_pairs:
            return
        best_pairs, n_best = _materialize_and_count(
            _top_n_per_group(pairs, ["a", "b"], ["differing", "left", "right"], 1)
        )
        links, n_links = _materialize_and_count(self._verified(best_pairs))
        if n_pairs > n_best > n_links:
            pair = F.struct("left", "right")
            failed_pairs = best_pairs.select("a", "b", pair.alias("tried")).join(
                links, ["a", "b"], "left_anti"
            )
            fallback_pairs, n_fallback = _materialize_and_count(
                attach(pairs, failed_pairs, ["a", "b"]).filter(pair != F.col("tried"))
            )
            if n_fallback:
                links = links.union(stored(self._verified(fallback_pairs)))
        merged_df = attach(
            self.groups_by_key,
            components(links).toDF("group", "merged"),
            ["group"],
            "left",
        )
        self.groups_by_key = stored(
            merged_df.select("key", F.coalesce("merged", "group").alias("group"))
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs `left, right`, from groups `a, b`, that pass the size and bitmap filters."""
        distinct_distance, repeat_distance = (
            _parity_hamming_distance(f"parity.{kind}", f"other.parity.{kind}")
            for kind in ("firsts", "repeats")
        )
        total_distance = distinct_distance + repeat_distance

        def may_match(size_field: str, distance: Column) -> Column:
            size = F.col("size")[size_field]
            other_size = F.col("other.size")[size_field]
            min_matches = self._matches_needed(size_field, size + other_size)
            return (F.least(size, other_size) >= min_matches) & (
                (size + other_size - distance) / 2 >= min_matches
            )

        return (
            pairs.filter(F.col("group") != F.col("other.group"))
            .filter(
                may_match("distinct", distinct_distance)
                & may_match("total", total_distance)
            )
            .select(
                F.least("key", "other.key").alias("left"),
                F.greatest("key", "other.key").alias("right"),
                F.least("group", "other.group").alias("a"),
                F.greatest("group", "other.group").alias("b"),
                total_distance.alias("differing"),
            )
            .distinct()
        )

    def _matches_needed(self, size_field: str, combined_size: Column) -> Column:
        return (
            combined_size
            * (self.thresholds[size_field] / (1 + self.thresholds[size_field]))
            - EPSILON
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by alignment and return the groups `a, b` of those that match."""
        with_texts = pairs
        for side in ("left", "right"):
            texts = attach(
                self.texts.toDF(side, f"{side}_text"),
                pairs.select(side).distinct(),
                [side],
                "left_semi",
            )
            # Spark splits skewed partitions of this join when one pivot appears in many pairs.
            with_texts = with_texts.join(texts, side)
        is_similar_udf = make_text_udf(self.method.alike, "boolean")
        return with_texts.filter(is_similar_udf("left_text", "right_text")).select(
            "a", "b"
        )


def _parity_hamming_distance(left: str, right: str) -> Column:
    """Return the Hamming distance of two parity bitmaps, a lower bound on the number of unshared k-mers.

    If one bitmap is twice as long as the other, it is XOR-folded in half. Larger length ratios return the bound 0.
    """

    def xor(lhs: Column | str, rhs: Column | str) -> Column:
        return F.zip_with(lhs, rhs, lambda a, b: a.bitwiseXOR(b))

    def popcount(bitmap: Column) -> Column:
        return F.aggregate(bitmap, F.lit(0), lambda acc, word: acc + F.bit_count(word))

    def folded_distance(shorter: str, longer: str) -> Column:
        half = F.size(shorter)
        return popcount(
            xor(shorter, xor(F.slice(longer, 1, half), F.slice(longer, half + 1, half)))
        )

    return (
        F.when(F.size(left) == F.size(right), popcount(xor(left, right)))
        .when(2 * F.size(left) == F.size(right), folded_distance(left, right))
        .when(F.size(left) == 2 * F.size(right), folded_distance(right, left))
        .otherwise(0)
    )


def query_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
