"""The file formats that the warehouse reads and writes."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, initcap
from pyspark.sql.types import StructType

from jamhouse.functions.clock import RANGE_DAYS, SLOTS_PER_DAY
from jamhouse.functions.numeric import plain_text


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed for a lossless write/read round trip.

    ``spellings`` maps data types to formatters that override Spark's default serialisation. Writers fail if the
    path already exists, so data is never overwritten.
    """

    source: str
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)
    spellings: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return (
            spark.read.format(self.source)
            .schema(schema)
            .options(**self.options, **self.read_options)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if formatted_columns := {
            name: self.spellings[dtype](col(name))
            for name, dtype in df.dtypes
            if dtype in self.spellings
        }:
            df = df.withColumns(formatted_columns)
        return (
            df.write.format(self.source).options(**self.options).mode("errorifexists")
        )


PARQUET = FileFormat("parquet")

# For files sorted by place. The Bloom filter skips row groups, and the page index locates the place in those that
# remain. Each page is limited to the row count of one place for one week.
PARQUET_BY_PLACE = FileFormat(
    "parquet",
    options={
        "parquet.bloom.filter.enabled#id_lieu": "true",
        "parquet.bloom.filter.expected.ndv#id_lieu": "200000",
        "parquet.page.row.count.limit": str(RANGE_DAYS * SLOTS_PER_DAY),
    },
)

CSV = FileFormat(
    "csv",
    options={
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
    # With a null sentinel that matches no real value, empty fields read as null if unquoted and as "" if quoted.
    read_options={
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    spellings={
        "double": plain_text,
        "boolean": lambda flag: initcap(flag.cast("string")),
    },
)

JSON = FileFormat(
    "json",
    options={"encoding": "UTF-8", "ignoreNullFields": "false"},
    read_options={"mode": "FAILFAST"},
)
