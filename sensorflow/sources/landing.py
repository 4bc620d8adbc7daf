"""Lines of JSON-lines files landed by edge gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every file below ``folder`` as a stream of ``(file_name, file_mtime, line)``.

    Files are taken in modification-time order and each is processed once; the
    checkpoint records which files were read, so a restart skips them.  Files are listed by a few
    tasks for each core: Spark's default is a task for each file, which takes longer than the reading.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > few:
        spark.conf.set(LISTING_TASKS, few)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("value").alias("line"),
    )
