"""Read the six source tables and the two edit inputs with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelreport.schemas import INPUT_SCHEMAS, SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table at ``folder/name.parquet``, either a single file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The report's source tables. Accepts any DataFrames with the expected columns."""

    category: DataFrame
    film_category: DataFrame
    film: DataFrame
    inventory: DataFrame
    rental: DataFrame
    payment: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(**{name: read_table(spark, folder, name) for name in SOURCE_SCHEMAS})

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Load the tables from a catalog namespace, projected and cast to the source schemas."""
        return cls(
            **{
                name: spark.table(f"{namespace}.{name}").select(schema.names).to(schema)
                for name, schema in SOURCE_SCHEMAS.items()
            }
        )
