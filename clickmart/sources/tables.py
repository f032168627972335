"""Reading the marketing tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder (a single file or a folder of part files). Reads are lazy and typed
with the declared schemas, so Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, *, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the stored schema is checked first (a footer read, no data
    scan), so a missing column or a changed type fails fast instead of
    surfacing as NULLs or a late cast error.
    """
    declared = TABLES[name]
    path = table_path(data_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class MarketingInputs:
    """The four tables behind last-paid-click attribution."""

    sessions: DataFrame
    leads: DataFrame
    vk_ads: DataFrame
    ya_ads: DataFrame


def read_inputs(spark: SparkSession, data_dir: str, *, verify: bool = False) -> MarketingInputs:
    return MarketingInputs(
        sessions=read_table(spark, data_dir, "sessions", verify=verify),
        leads=read_table(spark, data_dir, "leads", verify=verify),
        vk_ads=read_table(spark, data_dir, "vk_ads", verify=verify),
        ya_ads=read_table(spark, data_dir, "ya_ads", verify=verify),
    )
