"""Production runs per machine and changeover costs between products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.clock import to_seconds
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.rules import all_not_null
from lineworks.functions.states import CHANGEOVER, in_state, is_running
from lineworks.operators.graphs import shortest_paths
from lineworks.operators.sequences import find_consecutive_runs, lookup_marks_asof
from lineworks.schema import END, GOOD, MACHINE_PRODUCT_KEY, START, TOTAL
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize, with_ids

CHANGEOVER_KEY = ["from_product", "to_product"]


def find_production_runs(fact: DataFrame) -> DataFrame:
    """Group each machine's records, ordered by start time, into numbered runs of one product. Time gaps do not end a run."""
    aggregations = {
        "run_start": ("min", F.col(START)),
        "run_end": ("max", F.col(END)),
        "record_count": ("sum", F.lit(1)),
        "cc_minutes": (
            "sum",
            F.zeroifnull(F.when(in_state(CHANGEOVER), F.col("duration"))),
        ),
        "total_output": ("sum", F.zeroifnull(TOTAL)),
        "good_output": ("sum", F.zeroifnull(GOOD)),
    }
    records = fact.filter(all_not_null(*MACHINE_PRODUCT_KEY, START)).select(
        *map(trimmed, MACHINE_PRODUCT_KEY),
        to_seconds(START).alias("at"),
        *(expr.alias(name) for name, (_, expr) in aggregations.items())
    )
    return find_consecutive_runs(
        records,
        ["machine"],
        "product",
        {name: agg_func for name, (agg_func, _) in aggregations.items()},
    )


def changeover_matrix(fact: DataFrame) -> DataFrame:
    """Aggregate changeover (cleaning) time by product transition.

    Each changeover record is attributed to the products its machine ran immediately before and after it;
    the record's own product is ignored. `from_product` or `to_product` is null if there is no earlier or later run.
    """
    is_changeover = in_state(CHANGEOVER) & (F.col("duration") > 0)
    events = fact.filter(
        all_not_null("machine", START) & (is_changeover | is_running())
    ).select(
        trimmed("machine"),
        to_seconds(START).alias("at"),
        F.when(is_running(), F.trim("product")).alias("mark"),
        F.when(is_changeover, F.col("duration")).alias("cleaning_min"),
    )
    aggregations = {
        "records": F.count("cleaning_min"),
        "minutes": sum_or_zero("cleaning_min"),
    }
    return (
        lookup_marks_asof(
            events, ["machine"], aggregations, wanted=F.col("records") > 0
        )
        .groupBy(
            F.col("previous_mark").alias("from_product"),
            F.col("next_mark").alias("to_product"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("minutes").alias("total_minutes"),
            (F.sum("minutes") / F.sum("records")).alias("mean_minutes"),
        )
    )


def find_cheapest_changeover_paths(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Find the minimum changeover time between each pair in `products`, allowing intermediate products.

    Each edge is weighted by its mean changeover time. `next_product` is the first hop of a shortest path, and
    `direct_minutes` is the cost of the direct changeover, or null if none was recorded.
    """
    nodes = with_ids(
        products.select(F.trim("product_name").alias("name")).dropna().distinct()
    )

    def alias_nodes(id_column: str, name_column: str) -> DataFrame:
        return nodes.select(
            F.col("id").alias(id_column), F.col("name").alias(name_column)
        )

    edges = materialize(
        changeover_matrix(fact)
        .join(alias_nodes("source", "from_product"), "from_product")
        .join(alias_nodes("target", "to_product"), "to_product")
        .select("source", "target", F.col("mean_minutes").alias("cost"))
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_minutes"),
            ["source", "target"],
            "left",
        )
        .join(alias_nodes("source", "from_product"), "source")
        .join(alias_nodes("target", "to_product"), "target")
        .join(alias_nodes("first_hop", "next_product"), "first_hop")
        .select(
            *CHANGEOVER_KEY,
            F.col("cost").alias("best_minutes"),
            "direct_minutes",
            "next_product"
        )
    )


def query_production_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's consecutive runs of the same product."""
    return find_production_runs(ParquetSource(spark, data_dir).fact)


def query_changeover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changeover time for each product transition."""
    return changeover_matrix(ParquetSource(spark, data_dir).fact)


def query_cheapest_changeover_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum changeover time and next product for each reachable pair of products."""
    tables = ParquetSource(spark, data_dir)
    return find_cheapest_changeover_paths(tables.fact, tables.products)
