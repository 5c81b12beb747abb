"""Conform source data to the warehouse's column names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by case-insensitive name, replacing empty strings with null."""
    source_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in source_cols]
    if missing_cols:
        raise ValueError(f"the source lacks the columns {', '.join(missing_cols)}")
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return nullify_empty_strings(df.selectExpr(*cast_exprs))


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform_by_name`, for sources whose column order is fixed but whose column names may vary."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"expected the {len(schema)} columns {', '.join(schema.names)}, got {len(df.columns)}"
        )
    return conform_by_name(df.toDF(*schema.names), schema)


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    exprs = [
        f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*exprs)


def with_audit_columns(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the audit columns ``create_dt`` and ``update_dt``."""
    return df.withColumns({"create_dt": loaded_at, "update_dt": loaded_at})
