"""Exact edit-distance matching using equi-joins instead of all-pairs comparison.

Two strings are within k edits only if they share a deletion variant, formed by deleting at most k characters from each.
Strings that produce the same variant from the same deletion positions are interchangeable for matching, so two
representatives are enough. This bounds the join fan-out per variant, regardless of how many strings are similar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.skew import join_lookup
from lineworks.workspace import materialize_and_measure

MAX_EDIT_DISTANCE = 2
# A string has about length^2 / 2 two-deletion variants, and generating four costs about as much as one comparison.
PARTNERS_PER_SQUARED_LENGTH = 1 / 8


def _delete_char_at(text: Column, position_col: str) -> Column:
    """Delete the character at the 1-based position in `position_col`. Position 0 leaves `text` unchanged."""
    position = F.col(position_col)
    return F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _repartition_for_explode(texts: DataFrame) -> DataFrame:
    """Repartition across all cores before exploding each row into hundreds."""
    return texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text")


def find_single_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges `a, b` between the ids of distinct `id, text` rows at edit distance 1.

    Not every pair is returned: strings that differ at the same position are all linked to one representative,
    which yields the same connected components.
    """
    # Use a 128-bit digest to avoid shuffling long strings.
    variant_hash = F.unhex(F.md5(_delete_char_at(F.col("text"), "position")))
    variants = (
        _repartition_for_explode(texts)
        .withColumn("position", _explode_range(0, F.length("text")))
        .select("id", "position", variant_hash.alias("remnant"))
    )
    variant_window = Window.partitionBy("remnant").orderBy("position")
    deletion_match = F.min(F.when(F.col("position") == 0, F.col("id"))).over(
        variant_window
    )
    substitution_match = F.min("id").over(Window.partitionBy("remnant", "position"))
    linked = variants.withColumn("shorter", deletion_match).withColumn(
        "b", F.coalesce("shorter", substitution_match)
    )
    return linked.select(F.col("id").alias("a"), "b").filter(F.col("a") != F.col("b"))


def find_closest_matches(wanted: DataFrame, reference: DataFrame) -> DataFrame:
    """Match each `id, text` row in `wanted` to the closest `id, text` row in `reference`, within two edits.

    Returns `id, match_id, distance, is_tied` for matched rows only. Ties are broken by the lowest id.

    Two edits leave at least one of a reference string's three segments intact, so segments serve as blocking keys.
    Blocks large enough that direct comparison would cost more are matched by deletion variants instead.
    """
    query_keys = _generate_segment_keys(wanted, MAX_EDIT_DISTANCE)
    reference_keys = _generate_segment_keys(reference, 0)
    is_hot = F.col("count") > PARTNERS_PER_SQUARED_LENGTH * F.col("length") ** 2
    hot_keys, metrics = materialize_and_measure(
        reference_keys.groupBy("piece", "length")
        .count()
        .filter(is_hot)
        .select("piece"),
        pieces=F.count("*"),
    )

    def exclude_hot_keys(segment_keys: DataFrame) -> DataFrame:
        return join_lookup(segment_keys, hot_keys, ["piece"], "left_anti")

    def filter_to_hot_keys(texts: DataFrame, segment_keys: DataFrame) -> DataFrame:
        return texts.join(
            join_lookup(segment_keys, hot_keys, ["piece"], "left_semi")
            .select("id")
            .distinct(),
            "id",
        )

    candidates = _join_candidates(
        exclude_hot_keys(query_keys), exclude_hot_keys(reference_keys), "piece"
    )
    if metrics["pieces"]:
        candidates = candidates.unionByName(
            _find_candidates_by_deletion(
                filter_to_hot_keys(wanted, query_keys),
                filter_to_hot_keys(reference, reference_keys),
            )
        )
    return (
        candidates.distinct()
        .join(wanted.select("id", "text"), "id")
        .join(
            reference.select(
                F.col("id").alias("match_id"), F.col("text").alias("match")
            ),
            "match_id",
        )
        .withColumn("distance", F.levenshtein("text", "match", MAX_EDIT_DISTANCE))
        .filter(F.col("distance") >= 0)
        .groupBy("id")
        .agg(
            F.min(F.struct("distance", "match_id")).alias("best"),
            F.max_by("match_id", F.struct(-F.col("distance"), "match_id")).alias(
                "last_as_close"
            ),
        )
        .select(
            "id",
            "best.*",
            (F.col("last_as_close") != F.col("best.match_id")).alias("is_tied"),
        )
    )


def _join_candidates(queries: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores explode, so it would broadcast far too many rows.
    return (
        queries.hint("merge")
        .join(reference.select(key, F.col("id").alias("match_id")), key)
        .select("id", "match_id")
    )


def _find_candidates_by_deletion(wanted: DataFrame, reference: DataFrame) -> DataFrame:
    def generate_variants(texts: DataFrame) -> DataFrame:
        return (
            _repartition_for_explode(texts)
            .withColumn("later", _explode_range(0, F.length("text")))
            .withColumn("shortened", _delete_char_at(F.col("text"), "later"))
            .withColumn(
                "earlier", _explode_range(0, F.greatest(F.col("later") - 1, F.lit(0)))
            )
            .withColumn(
                "remnant", F.xxhash64(_delete_char_at(F.col("shortened"), "earlier"))
            )
        )

    min_max_ids = F.explode(F.array_distinct(F.array(F.min("id"), F.max("id"))))
    representatives = (
        generate_variants(reference)
        .groupBy("remnant", "earlier", "later")
        .agg(min_max_ids.alias("id"))
    )
    return _join_candidates(generate_variants(wanted), representatives, "remnant")


def _generate_segment_keys(texts: DataFrame, tolerance: int) -> DataFrame:
    """Generate a blocking key `piece` for each third of a string, varying length and offset by up to `tolerance`."""
    start, end = (
        F.floor((F.col("third") + offset) * F.col("length") / 3).cast("int")
        for offset in (0, 1)
    )
    segment = F.substring("text", start + F.col("shift") + 1, end - start)
    return (
        texts.withColumn(
            "length",
            _explode_range(F.length("text") - tolerance, F.length("text") + tolerance),
        )
        .withColumn("shift", _explode_range(-tolerance, tolerance))
        .withColumn("third", _explode_range(0, 2))
        .select("id", "length", F.xxhash64("length", "third", segment).alias("piece"))
    )
