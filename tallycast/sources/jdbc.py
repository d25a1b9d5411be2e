"""JDBC source for observations and sink for forecasts."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.functions.numbers import finite_or_null
from tallycast.session import new_work_folder

SETTING_PREFIX = "spark.tallycast.jdbc"
MAX_CONNECTIONS = 100
ROWS_PER_CALL = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC URL and credentials of a database that is reachable from every executor."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = MAX_CONNECTIONS

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in ``spark.tallycast.jdbc.{url,user,password}``, if any."""
        conf_keys = ("url", "user", "password")
        url, user, password = (
            spark.conf.get(f"{SETTING_PREFIX}.{key}", None) for key in conf_keys
        )
        return cls(url, user, password) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new embedded Derby database for experimenting in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"a cluster needs a database server; set {SETTING_PREFIX}.url"
            )
        location = urlparse(new_work_folder(spark, "database"))
        storage = "directory" if location.scheme in ("", "file") else "memory"
        if storage == "directory":
            spark._jvm.System.setProperty(
                "derby.stream.error.file", f"{location.path}.log"
            )
        # More connections only add contention on the Derby table and slow down appends.
        return cls(
            f"jdbc:derby:{storage}:{location.path};create=true", max_connections=2
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` in parallel, creating the table if it does not exist.

        Many databases reject NaN and infinity, so those are written as null. Writes are
        at-least-once: each connection commits independently, so a task retried after its commit
        writes duplicates. Include a key that readers can deduplicate on.
        """
        finite_cols = {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        writer = df.withColumns(finite_cols).write.option("batchsize", ROWS_PER_CALL)
        writer = writer.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, mode="append", properties=self._credentials())

    def query(
        self,
        spark: SparkSession,
        sql: str,
        partition_spec: tuple[str, object, object] | None = None,
    ) -> DataFrame:
        """Run ``sql`` in the database and return the result.

        If ``partition_spec`` is given as (column, lower, upper), ranges of that numeric or date
        column are read in parallel. The bounds only set the partition stride; they do not filter.
        """
        reader = spark.read.options(fetchsize=ROWS_PER_CALL, preferTimestampNTZ=True)
        if partition_spec:
            column, lower, upper = partition_spec
            n_partitions = min(
                self.max_connections, spark.sparkContext.defaultParallelism
            )
            reader = reader.options(
                partitionColumn=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=n_partitions,
            )
        return reader.jdbc(
            self.url, f"({sql}) AS result_rows", properties=self._credentials()
        )

    def query_in_ranges(self, spark: SparkSession, sql: str, column: str) -> DataFrame:
        """Run ``sql`` as a read partitioned on ``column``, querying the column's bounds first."""
        stored_names = {name.lower(): name for name in self.query(spark, sql).columns}
        quoted = self.quote(spark, stored_names.get(column, column))
        bounds_sql = f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM ({sql}) AS all_rows"
        lower, upper = self.query(spark, bounds_sql).first()
        return self.query(spark, sql, None if lower is None else (column, lower, upper))

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name with the JDBC dialect that Spark uses when creating the table."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}
