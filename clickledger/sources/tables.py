"""Parquet tables stored at `<data_dir>/<name>.parquet`, as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.schema import TABLES, Fields, to_ddl, empty_frame
from clickledger.sources.files import Location

# Maximum micro-batch size when processing a backlog of files.
BATCH_BYTES = 64 * 2**30

# By default Spark silently skips a new file that is a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path. Jobs share this convention so they can read each other's output."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read Parquet with an explicit schema, returning columns in schema order."""
    return spark.read.schema(to_ddl(fields)).parquet(path).select(*fields)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the declared input tables."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_or_empty(location: Location, fields: Fields) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if it does not exist yet."""
    if not location.exists():
        return empty_frame(location.spark, fields)
    return read_parquet(location.spark, location.path, fields)


def stream_parquet(
    spark: SparkSession,
    path: str,
    fields: Fields,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files arriving anywhere under a directory."""
    location = Location(spark, path)
    if location.is_file():
        # The file source rejects a single-file path but accepts a glob matching only that file.
        location = location.sibling(f"{{{location.name}}}")
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **rate_limit
    )
    return reader.schema(to_ddl(fields)).parquet(location.path)
