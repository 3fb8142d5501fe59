"""Detect and repair misspelled machine names, product names and state labels using fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.names import normalize_name
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import (
    CHANGEOVER,
    MAINTENANCE,
    NO_ORDER,
    UNCLASSIFIED,
    is_running,
)
from lineworks.operators.checks import flag_orphan_keys
from lineworks.operators.frames import union_all
from lineworks.operators.graphs import connected_components
from lineworks.operators.skew import join_lookup
from lineworks.operators.typos import (
    MAX_EDIT_DISTANCE,
    find_closest_matches,
    find_single_edit_links,
)
from lineworks.plans.cleaning import trim_names
from lineworks.schema import STATE
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, run_concurrently, with_ids


def orphan_name_suggestions(
    fact: DataFrame, machines: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orphan names in the fact table and suggest the closest dimension name within two edits, if any.

    Edit distance is case-insensitive, so a name that differs only in case is suggested at distance 0.
    """
    dimensions = {"machine": machines, "product": products}

    def build_suggestions(key_col: str) -> DataFrame:
        dim_names = _get_dimension_names(key_col, dimensions[key_col])
        return _suggest_closest_names(
            _count_fact_names(fact, key_col), dim_names, dim_names
        ).select(
            F.lit(key_col).alias("name_kind"),
            F.col("name").alias("orphan_name"),
            "record_count",
            "suggestion",
            F.col("distance").alias("edit_distance"),
        )

    return union_all(run_concurrently(fact.sparkSession, build_suggestions, dimensions))


def _get_dimension_names(key_col: str, dimension: DataFrame) -> DataFrame:
    return dimension.select(F.trim(f"{key_col}_name").alias("name")).dropna().distinct()


def _count_fact_names(fact: DataFrame, key_col: str) -> DataFrame:
    return (
        fact.filter(all_not_null(key_col))
        .groupBy(F.trim(key_col).alias("name"))
        .agg(F.count("*").alias("record_count"))
    )


def _suggest_closest_names(
    fact_names: DataFrame, dim_names: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the `fact_names` missing from `dim_names`, with the closest match in `candidates` as `suggestion`."""
    # IDs are assigned in name order, so the lowest ID belongs to the name that sorts first.
    candidates = with_ids(candidates.orderBy("name")).withColumn(
        "text", F.lower("name")
    )
    unmatched = flag_orphan_keys(
        fact_names, "name", dim_names, "name", "unlisted"
    ).filter("unlisted")
    orphans = with_ids(unmatched).withColumn("text", F.lower("name"))
    suggestions = candidates.select(
        F.col("id").alias("match_id"), F.col("name").alias("suggestion")
    )
    return orphans.join(
        find_closest_matches(orphans, candidates).join(suggestions, "match_id"),
        "id",
        "left",
    )


def _find_unambiguous_repairs(
    fact: DataFrame, key_col: str, dimension: DataFrame, max_distance: int
) -> DataFrame:
    """Return `<key_col>, suggestion` for orphan names with a unique closest dimension name, ignoring case."""
    fact_names = materialize(_count_fact_names(fact, key_col))
    dim_names = _get_dimension_names(key_col, dimension)
    most_frequent = F.min_by(
        "name", F.struct(-F.zeroifnull("record_count"), "name")
    ).alias("name")
    candidates = (
        dim_names.join(fact_names, "name", "left")
        .groupBy(F.lower("name"))
        .agg(most_frequent)
        .select("name")
    )
    unambiguous = _suggest_closest_names(fact_names, dim_names, candidates).filter(
        (F.col("distance") <= max_distance) & ~F.col("is_tied")
    )
    return materialize(unambiguous.select(F.col("name").alias(key_col), "suggestion"))


def cluster_machine_names(
    fact: DataFrame, machines: DataFrame, targets: DataFrame
) -> DataFrame:
    """Cluster machine name spellings into connected components linked by single edits.

    Case and padding are ignored. A cluster's `canonical_name` is the spelling with the most records.
    """
    name_counts = [
        fact.groupBy("machine").count(),
        machines.select(
            F.col("machine_name").alias("machine"), F.lit(0).alias("count")
        ),
        targets.select("machine", F.lit(0).alias("count")),
    ]
    spellings = with_ids(
        union_all(name_counts)
        .groupBy(normalize_name("machine").alias("text"))
        .agg(F.sum("count").alias("record_count"))
        .filter(F.col("text") != "")
    )
    components = connected_components(
        find_single_edit_links(spellings)
    ).withColumnRenamed("node", "id")
    members = spellings.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    clusters = members.groupBy("component").agg(
        F.min_by("text", F.struct(-F.col("record_count"), "text")).alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
    )
    return join_lookup(members, materialize(clusters), ["component"]).select(
        F.col("text").alias("spelling"),
        "record_count",
        "canonical_name",
        "cluster_size",
    )


def suggest_state_labels(fact: DataFrame) -> DataFrame:
    """Suggest corrections for misspelled state labels that count as running, with the misclassified minutes."""
    normalized_label = normalize_name(STATE)
    suggestion = F.when(normalized_label == UNCLASSIFIED, UNCLASSIFIED)
    for label in (CHANGEOVER, MAINTENANCE, NO_ORDER):
        suggestion = suggestion.when(
            F.levenshtein(normalized_label, F.lit(label.lower()), MAX_EDIT_DISTANCE)
            >= 0,
            label,
        )
    # Drop null suggestions with explode: a filter would be pushed below the aggregation and evaluated per record.
    non_null_suggestion = F.explode(F.array_compact(F.array(suggestion)))
    return (
        fact.filter(is_running())
        .groupBy(STATE)
        .agg(
            F.count("*").alias("record_count"), F.sum("duration").alias("misplaced_min")
        )
        .select(
            STATE,
            non_null_suggestion.alias("suggestion"),
            "record_count",
            "misplaced_min",
        )
    )


def repair_spellings(
    fact: DataFrame, machines: DataFrame, products: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Trim names and apply the suggested name and label corrections. `repairs` counts the corrections per row.

    A name is replaced only if it has a unique closest dimension name within `max_distance` edits. If the dimension
    has several case variants of that name, the most frequent one in the fact table is used. Add new machines to
    the dimension first: a new name that resembles a single existing one would be treated as a typo.
    """
    spark = fact.sparkSession
    dimensions = {"machine": machines, "product": products}
    name_corrections = run_concurrently(
        spark,
        lambda key_col: _find_unambiguous_repairs(
            fact, key_col, dimensions[key_col], max_distance
        ),
        dimensions,
    )
    corrections = dict(zip(dimensions, name_corrections))
    corrections[STATE] = materialize(suggest_state_labels(fact))
    repaired = trim_names(fact).withColumn("repairs", F.lit(0))
    for column_name, lookup in corrections.items():
        repaired = (
            join_lookup(
                repaired, lookup.select(column_name, "suggestion"), [column_name]
            )
            .withColumn(column_name, F.coalesce("suggestion", column_name))
            .withColumn(
                "repairs", F.col("repairs") + all_not_null("suggestion").cast("int")
            )
            .drop("suggestion")
        )
    return repaired.select(*fact.columns, "repairs")


def query_state_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled state labels and the time they misclassify as run time."""
    return suggest_state_labels(ParquetSource(spark, data_dir).fact)


def query_repair_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with misspelled names and labels corrected."""
    tables = ParquetSource(spark, data_dir)
    return repair_spellings(tables.fact, tables.machines, tables.products)


def query_orphan_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dimension name for each orphan name."""
    tables = ParquetSource(spark, data_dir)
    return orphan_name_suggestions(tables.fact, tables.machines, tables.products)


def query_machine_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machine name spellings and select a canonical name for each cluster."""
    tables = ParquetSource(spark, data_dir)
    return cluster_machine_names(tables.fact, tables.machines, tables.targets)
