"""Keyed tables in Cassandra, for serving lookups without going through Spark.

Requires the Spark Cassandra connector on the classpath, registered as a catalog:
``spark.sql.catalog.<catalog>=com.datastax.spark.connector.datasource.CassandraCatalog``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.tables import Table, conform_to_schema


@dataclass(frozen=True)
class CassandraTable(Table):
    """The Cassandra table ``catalog.keyspace.name``, partitioned by the first key column.

    The second key column is a descending clustering key. Every insert is an upsert by primary key.
    """

    spark: SparkSession
    name: str
    schema: str
    key: tuple[str, str]
    provider: str = "cassandra"

    def create_if_absent(self) -> None:
        partition_key, clustering_key = self.key
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema}) USING {self.provider} "
            f"PARTITIONED BY ({partition_key}) TBLPROPERTIES (clustering_key = '{clustering_key}.desc')",
            {"name": self.name},
        )

    def read(self) -> DataFrame:
        return conform_to_schema(self.spark.table(self.name), self.schema)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching full or partial keys, using the connector's direct join."""
        join_keys = [name for name in self.key if name in keys.columns]
        return keys.select(join_keys).distinct().join(self.read(), join_keys)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert one row per key. Null or missing fields keep their stored values."""
        writer = (
            conform_to_schema(changes, self.schema)
            .write.format(self.provider)
            .partitionBy(self.key[0])
        )
        writer = writer.option("spark.cassandra.output.ignoreNulls", True)
        writer.saveAsTable(self.name, mode="append")

    upsert_in_bulk = upsert
