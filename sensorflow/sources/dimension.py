"""The device-type dimension: reading, validating, pinning and writing it.

The dimension is small and keyed by ``id``.  A job loads it once, validates the key,
pins the rows in the checkpoint folder so the whole run sees one snapshot, and
broadcasts it to the readings only after its size is known to fit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import pin

DIMENSION_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("type_name", T.StringType())]
)

CHANGE_SCHEMA = "id int, type_name string, submitted_at timestamp, batch_id long"

#: Largest dimension, in bytes of ids and names, that the jobs broadcast; beyond it the lookup join shuffles instead.
BROADCAST_BYTES = 64 << 20


class InvalidDimension(ValueError):
    """The dimension breaks its key or not-null rules."""


@dataclass(frozen=True)
class Snapshot:
    """A validated, pinned copy of the dimension, its row count and its size."""

    table: DataFrame
    rows: int
    size: int

    def lookup_side(self) -> DataFrame:
        """The dimension as the build side of a lookup join: broadcast when it fits."""
        table = self.table.select("id", "type_name")
        return F.broadcast(table) if self.size <= BROADCAST_BYTES else table


def dimension_stats(types: DataFrame) -> dict:
    """Row count, null ids, null names and repeated ids, in one small job."""
    per_id = types.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type_name").isNull()).alias("null_names")
    )
    row = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum("null_names"), F.lit(0)).alias("null_names"),
        F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    ).first()
    return row.asDict()


def validate_dimension(types: DataFrame) -> int:
    """Raise :class:`InvalidDimension` unless ids are present and unique and names are present."""
    stats = dimension_stats(types)
    problems = [f"{stats[k]} {k.replace('_', ' ')}" for k in ("null_ids", "repeated_ids", "null_names") if stats[k]]
    if problems:
        raise InvalidDimension("device types rejected: " + ", ".join(problems))
    return int(stats["rows"])


def load_snapshot(types: DataFrame) -> Snapshot:
    """Validate the dimension, then pin it so later source changes do not reach this run."""
    rows = validate_dimension(types)
    table = pin(types.select("id", "type_name"))
    size = table.agg(F.coalesce(F.sum(F.octet_length("type_name") + 24), F.lit(0))).first()[0]
    return Snapshot(table, rows, int(size))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass(frozen=True)
class ParquetDimension:
    """The dimension kept as a Parquet dataset at ``path``.

    Each write adds a whole new version in a folder of its own; readers take the newest one that is
    complete.  A write that is cut short thus leaves the version before it in force.  A folder without
    versions is read as it is.  Writers may run at the same time: a version is written aside and then
    renamed, which only one of them can do for each number; the others start again from its rows.
    """

    path: str

    def _files(self, spark: SparkSession):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return hpath, hpath(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, spark: SparkSession, complete: bool = True) -> list[int]:
        hpath, files = self._files(spark)
        folders = [x.getPath() for x in files.globStatus(hpath(f"{self.path}/version-*")) or []]
        whole = [x for x in folders if not complete or files.exists(hpath(x, "_SUCCESS"))]
        return sorted(int(x.getName().removeprefix("version-")) for x in whole)

    def ensure_table(self, spark: SparkSession) -> None:
        """Nothing to do: a folder that doesn't exist reads as an empty table."""

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows, or an empty table when none was written yet."""
        versions = self._versions(spark)
        if versions:
            return spark.read.parquet(f"{self.path}/version-{versions[-1]}").select("id", "type_name")
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], DIMENSION_SCHEMA)
        return spark.read.schema(DIMENSION_SCHEMA).parquet(self.path)

    def update(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``change`` of the newest rows; it is worked out again if another writer comes first."""
        hpath, files = self._files(spark)
        while True:
            version = max(self._versions(spark, complete=False), default=0) + 1
            aside = f"_rows-{uuid.uuid4().hex}"  # readers skip names that begin like this
            change(self.read(spark)).select("id", "type_name").write.parquet(f"{self.path}/{aside}")
            target = hpath(f"{self.path}/version-{version}")
            # Where the version exists already, the folder is moved into it instead of taking its name.
            if files.rename(hpath(f"{self.path}/{aside}"), target) and not files.exists(hpath(target, aside)):
                return

    def write(self, table: DataFrame) -> None:
        """Replace the stored rows; ``table`` may read this path."""
        self.update(table.sparkSession, lambda _: table)


@dataclass(frozen=True)
class ChangeLog:
    """Change batches of the dimension below ``folder``, each in a folder of its own."""

    folder: str

    def add(self, changes: DataFrame) -> None:
        """Add whole batches of accepted changes; one that is there already is replaced."""
        writer = changes.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.folder):
            return spark.createDataFrame([], CHANGE_SCHEMA)
        return spark.read.schema(CHANGE_SCHEMA).parquet(self.folder)


@dataclass(frozen=True)
class JdbcDimension:
    """The dimension in a SQL database, reached over JDBC.

    Spark's JDBC writer cannot upsert, so :meth:`write` loads the rows into a staging
    table and issues one merge statement on the driver's connection.
    """

    url: str
    table: str = "device_types"
    properties: dict | None = None
    dialect: str = "postgresql"

    def _props(self) -> dict:
        driver = {"driver": "org.postgresql.Driver"} if self.dialect == "postgresql" else {}
        return driver | (self.properties or {})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self._props()).select("id", "type_name")

    def create_statement(self) -> str:
        return (
            f"CREATE TABLE IF NOT EXISTS {self.table} "
            "(id INT PRIMARY KEY, type_name TEXT NOT NULL)"
        )

    def merge_statement(self, staging: str) -> str:
        if self.dialect == "postgresql":
            return (
                f"INSERT INTO {self.table} (id, type_name) SELECT id, type_name FROM {staging} "
                "ON CONFLICT (id) DO UPDATE SET type_name = EXCLUDED.type_name"
            )
        return (
            f"MERGE INTO {self.table} t USING {staging} s ON t.id = s.id "
            "WHEN MATCHED THEN UPDATE SET type_name = s.type_name "
            "WHEN NOT MATCHED THEN INSERT (id, type_name) VALUES (s.id, s.type_name)"
        )

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self._props().items():
            if key != "driver":
                props.setProperty(key, str(value))
        if "driver" in self._props():  # as Spark's own reader does, so that drivers from --packages are found
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self._props()["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        finally:
            conn.close()

    def ensure_table(self, spark: SparkSession) -> None:
        self._execute(spark, self.create_statement())

    def write(self, table: DataFrame) -> None:
        """Upsert ``table`` by id: stage it, then merge it in one transaction."""
        spark = table.sparkSession
        staging = f"{self.table}_staging"
        table.select("id", "type_name").write.mode("overwrite").jdbc(self.url, staging, properties=self._props())
        self._execute(spark, self.create_statement(), self.merge_statement(staging))
