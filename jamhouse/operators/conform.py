"""Helpers for conforming DataFrames to a schema."""

from collections.abc import Collection
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DecimalType, StructType


def conform_to_schema(
    rows: DataFrame, schema: StructType, **defaults: Any
) -> DataFrame:
    """Cast ``rows`` to ``schema``, filling each missing column with its default, or with null if it is nullable."""
    fill_values = {field.name: None for field in schema if field.nullable} | defaults
    missing_cols = [name for name in schema.names if name not in rows.columns]
    if missing_required := [name for name in missing_cols if name not in fill_values]:
        raise ValueError(
            f"Required columns have neither a value nor a default: {missing_required}."
        )
    filled_df = rows.withColumns(
        {name: lit(fill_values[name]) for name in missing_cols}
    )
    return filled_df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def cast_decimals_to_double(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast decimal columns not in ``keep`` to double. Apply this last, after all rounding and ranking."""
    decimal_cols = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, DecimalType) and f.name not in keep
    ]
    return rows.withColumns({name: expr(f"double({name})") for name in decimal_cols})


def union_all(*dfs: DataFrame, fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
