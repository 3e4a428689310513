"""Native Spark bucketing for table folders, so joins on the table key shuffle only the other side.

Spark reads bucketing metadata only from its catalog. The tables registered here are external and own no data.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tiffin.storage.spec import TableSpec

# Bucket count applied on a table's first write. If unset, new tables are not bucketed.
BUCKETS_SETTING = "spark.tiffin.buckets"


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, spec: TableSpec, location: str
) -> None:
    """Write a new folder, bucketed and sorted by the table key."""
    table_name = _get_catalog_table_name(location)
    writer.bucketBy(spec.buckets, *spec.key).sortBy(*spec.key).saveAsTable(
        table_name, "parquet", path=location
    )
    spark.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, spec: TableSpec, location: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given ``folders`` under ``location`` as partitions of a single bucketed table."""
    table_name = _get_catalog_table_name(location + spec.to_layout())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.stored_columns}, folder string) USING parquet "
        f"PARTITIONED BY (folder) CLUSTERED BY ({', '.join(spec.key)}) INTO {spec.buckets} BUCKETS "
        f"LOCATION {location!r}"
    )
    partitions = [
        f"PARTITION (folder = {folder!r}) LOCATION {location + '/' + folder!r}"
        for folder in folders
    ]
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
    return spark.table(table_name).filter(col("folder").isin(*folders)).drop("folder")


def _get_catalog_table_name(identifier: str) -> str:
    return f"tiffin_{hashlib.sha256(identifier.encode()).hexdigest()[:24]}"
