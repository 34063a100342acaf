"""Read tables in any format supported by Spark."""

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from genosieve.errors import InputError
from genosieve.schema import require_columns


def read_table(
    spark: SparkSession,
    name: str,
    path: str | None,
    table_format: str = "parquet",
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a table, raising an error that includes `name` if the table or a required column is missing.

    Column names are normalized to snake_case, so names such as `DamagePredCount` or `contigName` need no preprocessing.
    `table_format` may be "delta" if the session has the Delta connector.
    """
    if not path:
        raise InputError(f"the {name} table is needed, but no path was given for it")
    try:
        df = spark.read.format(table_format).load(str(path))
    except AnalysisException as error:
        raise InputError(
            f"cannot read the {name} table at {path}: {error.getMessage()}"
        ) from error
    return require_columns(snake_case_columns(df), required, name)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns and nested fields to snake_case."""
    target_schema = _snake_case_type(df.schema)
    if target_schema == df.schema:
        return df
    return df.select(
        *(
            col(f"`{old.name}`").cast(new.dataType).alias(new.name)
            for old, new in zip(df.schema, target_schema)
        )
    )


def _snake_case_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _snake_case_type(data_type.elementType), data_type.containsNull
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    _snake_case(field.name),
                    _snake_case_type(field.dataType),
                    field.nullable,
                    field.metadata,
                )
                for field in data_type
            ]
        )
    return data_type


def _snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z][a-z])", "_", name).lower()
