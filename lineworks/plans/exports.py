"""Profile a CSV export and preview the impact of loading it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lineworks.functions.cells import inferred_type, read_cell, read_decimal, read_text
from lineworks.functions.clock import start_date
from lineworks.functions.figures import sum_or_zero
from lineworks.functions.names import trimmed
from lineworks.functions.states import is_planned
from lineworks.operators.frames import explode_rows, union_all
from lineworks.operators.skew import group_in_partitions, count_with_key_sample
from lineworks.plans.cleaning import get_positive_target_rates
from lineworks.schema import (
    END,
    FACT,
    FACT_COLUMNS,
    MACHINE_PRODUCT_KEY,
    START,
    TARGETS,
    get_table_schema,
)
from lineworks.sources.csv_files import (
    csv_scan,
    normalize_column_names,
    parse_timestamps,
    read_cells,
)
from lineworks.sources.line_archive import (
    SHEETS,
    exported_records,
    is_data_line,
    is_header,
    line_fields,
    read_sheet,
)
from lineworks.sources.tables import ParquetSource
from lineworks.workspace import materialize


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """Infer the column names and types of each sheet by scanning every cell.

    `text_count` is the number of non-numeric cells in a column, excluding missing values.
    """
    headers = lines.filter(is_header())
    max_columns = headers.agg(F.max(F.size(F.split("line_text", ",")))).first()[0] or 1
    field_names = [f"field_{position}" for position in range(max_columns)]

    def explode_cells(df: DataFrame) -> DataFrame:
        fields = df.select("sheet", line_fields(field_names).alias("fields"))
        return fields.select(
            "sheet",
            explode_rows(
                {"ordinal": ordinal, "cell": F.col("fields")[name]}
                for ordinal, name in enumerate(field_names, start=1)
            ),
        )

    cell = F.col("cell")
    columns = (
        explode_cells(headers)
        .filter(cell.isNotNull())
        .groupBy("sheet", "ordinal")
        .agg(F.min(F.translate(cell, " ", "_")).alias("column_name"))
    )
    profiles = (
        explode_cells(lines.filter(is_data_line()))
        .groupBy("sheet", "ordinal")
        .agg(
            inferred_type(cell).alias("data_type"),
            F.count_if(read_text(cell).isNull()).alias("missing_count"),
            (F.count(read_text(cell)) - F.count(read_decimal(cell))).alias(
                "text_count"
            ),
        )
    )
    return (
        columns.join(profiles, ["sheet", "ordinal"], "left")
        .fillna({"data_type": "double", "missing_count": 0, "text_count": 0})
        .select(
            "sheet",
            "column_name",
            "ordinal",
            "data_type",
            "missing_count",
            "text_count",
        )
    )


def find_unparseable_csv_cells(lines: DataFrame) -> DataFrame:
    """Locate non-empty timestamp and numeric cells in the fact export that would load as null."""
    non_string_fields = [
        field for field in get_table_schema(FACT) if field.dataType != StringType()
    ]
    fields = F.col("fields")
    cells = explode_rows(
        {
            "column_name": field.name,
            "raw_value": fields[field.name],
            "loads": read_cell(fields[field.name], field.dataType).isNotNull(),
        }
        for field in non_string_fields
    )
    return (
        lines.filter((F.col("sheet") == SHEETS[FACT]) & is_data_line())
        .withColumn("fields", line_fields(FACT_COLUMNS))
        .select("file_name", "line_no", cells)
        .filter(~F.col("loads") & read_text(F.col("raw_value")).isNotNull())
        .drop("loads")
    )


def diff_export_against_table(fact: DataFrame, exported: DataFrame) -> DataFrame:
    """Count the rows kept, added and lost per start date if the export overwrote the fact table.

    Duplicates are counted: a record stored three times and exported once gives one kept row and two lost rows.
    Dates present on only one side cannot match, so their rows are just counted. Rows on shared dates are compared
    in partitions of bounded size.
    """
    # Materialize the export so that it is parsed only once.
    exported = materialize(exported.select(*FACT_COLUMNS))
    tagged_dfs = [
        df.select(*FACT_COLUMNS, F.lit(is_export).alias("new"))
        for df, is_export in ((fact, False), (exported, True))
    ]
    records = union_all(tagged_dfs).select("*", start_date())
    is_new = F.col("new")
    kept_count = F.least("before", "after")
    epoch_day = F.unix_date("start_date")

    counts = materialize(
        count_with_key_sample(records, FACT_COLUMNS, "start_date", "new")
    )
    daily_counts = counts.groupBy("start_date").agg(
        sum_or_zero("count", ~is_new).alias("before"),
        sum_or_zero("count", is_new).alias("after"),
    )
    shared_day_counts = dict(
        daily_counts.filter(kept_count > 0)
        .select(epoch_day, F.col("before") + F.col("after"))
        .collect()
    )
    is_shared = epoch_day.isin(list(shared_day_counts)) | (
        epoch_day.isNull() & F.lit(None in shared_day_counts)
    )

    def count_occurrences(partition: DataFrame) -> DataFrame:
        return partition.groupBy(*FACT_COLUMNS).agg(
            F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after")
        )

    occurrences = group_in_partitions(
        records.filter(is_shared),
        FACT_COLUMNS,
        count_occurrences,
        size=sum(shared_day_counts.values()),
        sample=counts.filter(is_shared),
    )
    return (
        union_all(
            [
                occurrences.select(start_date(), "before", "after"),
                daily_counts.filter(kept_count == 0),
            ]
        )
        .groupBy("start_date")
        .agg(
            F.sum(kept_count).alias("kept_rows"),
            F.sum(F.col("after") - kept_count).alias("added_rows"),
            F.sum(F.col("before") - kept_count).alias("lost_rows"),
        )
    )


def find_target_speed_changes(
    fact: DataFrame, targets: DataFrame, exported_targets: DataFrame
) -> DataFrame:
    """Find machine-product pairs whose highest positive target rate the export would add, remove or change.

    Targets have no effective dates, so a load restates all history; `expected_output_change` measures the impact.
    """
    old_rate = F.col("old_rate")
    new_rate = F.col("new_rate")
    planned_minutes = (
        fact.filter(is_planned())
        .groupBy(*map(trimmed, MACHINE_PRODUCT_KEY))
        .agg(F.sum("duration").alias("planned_min"))
    )
    return (
        get_positive_target_rates(targets)
        .withColumnRenamed("rate", "old_rate")
        .join(
            get_positive_target_rates(exported_targets).withColumnRenamed(
                "rate", "new_rate"
            ),
            MACHINE_PRODUCT_KEY,
            "full",
        )
        .filter(~old_rate.eqNullSafe(new_rate))
        .withColumn(
            "change",
            F.when(old_rate.isNull(), "added")
            .when(new_rate.isNull(), "removed")
            .otherwise("changed"),
        )
        .join(planned_minutes, MACHINE_PRODUCT_KEY, "left")
        .fillna({"planned_min": 0})
        .withColumn(
            "expected_output_change",
            F.col("planned_min")
            * (F.zeroifnull(new_rate) - F.zeroifnull(old_rate))
            / 60
            + 0.0,
        )
    )


def query_target_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target speeds that loading the export would change."""
    tables = ParquetSource(spark, data_dir)
    exported_targets = read_sheet(
        tables.export_lines,
        TARGETS,
        partial(csv_scan, schema=get_table_schema(TARGETS)),
    )
    return find_target_speed_changes(tables.fact, tables.targets, exported_targets)


def query_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported target speeds without an explicit schema."""
    return read_sheet(ParquetSource(spark, data_dir).export_lines, TARGETS, csv_scan)


def query_normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact export as strings, with SQL-compatible column names."""
    return normalize_column_names(
        read_sheet(ParquetSource(spark, data_dir).export_lines, FACT, read_cells)
    )


def query_parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact export as strings, parsing only the start and end timestamps."""
    return parse_timestamps(query_normalize_column_names(spark, data_dir), [START, END])


def query_fact_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fact export into typed records."""
    return exported_records(ParquetSource(spark, data_dir).export_lines)


def query_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the CSV export."""
    return infer_csv_schema(ParquetSource(spark, data_dir).export_lines)


def query_csv_cell_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported timestamps and numbers that would load as null."""
    return find_unparseable_csv_cells(ParquetSource(spark, data_dir).export_lines)


def query_export_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load would keep, add and remove per day."""
    tables = ParquetSource(spark, data_dir)
    return diff_export_against_table(tables.fact, exported_records(tables.export_lines))
