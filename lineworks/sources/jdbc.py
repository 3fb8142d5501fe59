"""Read and write tables in an external relational database over JDBC."""

import tempfile
from collections.abc import Mapping, Sequence
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from lineworks.sources.tables import Tables
from lineworks.workspace import is_local

URL_SETTING = "spark.lineworks.jdbc.url"
BATCH_ROWS = 1000
MAX_WRITE_ATTEMPTS = 3
# Limit parallelism: a database supports far fewer connections than a cluster has tasks.
NUM_CONNECTIONS = 8
# SQLSTATE prefixes for "table not found" in the SQL standard and in X/Open.
_TABLE_NOT_FOUND_SQLSTATES = ("42", "S0002")


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_connections: int = NUM_CONNECTIONS,
) -> int:
    """Overwrite `table` with `df` in batches of 1,000 rows over parallel connections, and return the row count.

    If an executor is lost just after a task commits, the retried task inserts duplicates. The row count is therefore
    verified after the write, and the table is rewritten on a mismatch. `df` should be cheap to recompute.
    """
    expected_count = df.count()
    writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=num_connections)
    for _ in range(MAX_WRITE_ATTEMPTS):
        writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
        (actual_count,) = _read_jdbc(
            df.sparkSession, url, f"(SELECT COUNT(*) AS n FROM {table}) t", properties
        ).first()
        if actual_count == expected_count:
            return expected_count
    raise OSError(
        f"{table} holds {actual_count} rows after {expected_count} were sent."
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = NUM_CONNECTIONS,
) -> DataFrame:
    """Read `table` in roughly `num_partitions` range partitions, with timestamps as TIMESTAMP_NTZ.

    Predicate pushdown is disabled because the database may compare strings less strictly than Spark does.
    """
    return _read_jdbc(
        spark,
        url,
        table,
        properties,
        _build_partition_predicates(spark, url, table, properties, num_partitions),
    )


def _read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None,
    predicates: Sequence[str] = (),
) -> DataFrame:
    options = {
        "preferTimestampNTZ": "true",
        "pushDownPredicate": "false",
        "fetchsize": str(BATCH_ROWS),
    }
    return spark.read.jdbc(
        url,
        table,
        predicates=list(predicates) or None,
        properties={**options, **(properties or {})},
    )


def _build_partition_predicates(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None,
    num_partitions: int,
) -> list[str]:
    """Build SQL predicates that split `table` into similarly sized partitions, with each row in exactly one.

    The tables have no key, and outliers would skew equal-width ranges. Instead, partition on the first numeric column
    (falling back to the length of the first string column), query the database for each range's row count and mean,
    and split oversized ranges at their means.
    """
    schema = _read_jdbc(spark, url, table, properties).schema
    quote_identifier = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    ).quoteIdentifier
    candidate_exprs = [
        quote_identifier(field.name)
        for field in schema
        if isinstance(field.dataType, NumericType)
    ]
    candidate_exprs += [
        f"{{fn LENGTH({quote_identifier(field.name)})}}"
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    if not candidate_exprs:
        return []
    partition_expr, boundaries, predicates = candidate_exprs[0], [], ["1 = 1"]
    for _ in range((num_partitions - 1).bit_length()):
        aggregates_sql = ", ".join(
            f"{function}(CASE WHEN {predicate} THEN 1e0 * {partition_expr} END) AS {function}_{index}"
            for index, predicate in enumerate(predicates)
            for function in ("COUNT", "AVG")
        )
        stats = _read_jdbc(
            spark, url, f"(SELECT {aggregates_sql} FROM {table}) t", properties
        ).first()
        counts, means = stats[::2], stats[1::2]
        boundaries = sorted(
            {
                *boundaries,
                *(
                    float(mean)
                    for count, mean in zip(counts, means)
                    if count * num_partitions > sum(counts)
                ),
            }
        )
        if not boundaries:
            break
        predicates = [
            f"{partition_expr} < {boundaries[0]} OR {partition_expr} IS NULL",
            *(
                f"{partition_expr} >= {lower} AND {partition_expr} < {upper}"
                for lower, upper in pairwise(boundaries)
            ),
            f"{partition_expr} >= {boundaries[-1]}",
        ]
    return predicates


class JdbcSource(Tables):
    """Table source for the JDBC database at `url`, including tables loaded by other tools."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.url, self.properties = url, properties

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Raises if the database is unreachable."""
        try:
            _read_jdbc(self.spark, self.url, table, self.properties)
        except (PySparkException, Py4JJavaError) as error:
            if not _sql_state(error).startswith(_TABLE_NOT_FOUND_SQLSTATES):
                raise
            return False
        return True

    def stored(self, table: str) -> DataFrame:
        df = read_jdbc_table(self.spark, self.url, table, self.properties)
        return df.toDF(*(name.lower() for name in df.columns))


def _sql_state(error: PySparkException | Py4JJavaError) -> str:
    """Return the SQLSTATE of a JDBC or Spark exception. The two name the getter differently."""
    exception = error.java_exception if isinstance(error, Py4JJavaError) else error
    getters = {"getSQLState", "getSqlState"} & set(dir(exception))
    return next((getattr(exception, getter)() or "" for getter in getters), "")


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in `spark.lineworks.jdbc.url`.

    If it is unset in local mode, fall back to a new embedded Derby database. That needs no server, but
    is visible only to this process, so it cannot be used on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    derby_dir = tempfile.mkdtemp(prefix="lineworks-derby-")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_dir}/derby.log"
    )
    return f"jdbc:derby:{derby_dir}/database;create=true"
