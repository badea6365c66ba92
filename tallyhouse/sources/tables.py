"""The four input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schema import (
    CORRECTION_SCHEMA,
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    SALES_SCHEMA,
)

DEFAULT_BATCH_BYTES = 64 * 1024**3

# By default Spark skips files more than a week older than the newest one, which often includes
# backfills. This value effectively disables the age limit.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with a declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream files as they arrive, regardless of age, at ``batch_bytes`` per micro-batch."""
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        )
        # The file source only accepts a single file if its path is a glob, hence the braces.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


SALES_RECORDS = InputTable("sales_records", SALES_SCHEMA)
SALES_CSV_FILES = InputTable("sales_csv_files", DELIVERY_SCHEMA)
SALES_FEED = InputTable("sales_feed", FEED_SCHEMA)
SALES_CORRECTIONS = InputTable("sales_corrections", CORRECTION_SCHEMA)
