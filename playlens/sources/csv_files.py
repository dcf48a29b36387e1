"""Read and write UTF-8 CSV with a header row, quotes escaped by doubling, and arrays as Python list literals.

Only an empty field is read as null, so ``NA`` stays a string and an empty string round-trips to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from playlens.functions.literals import from_python_literal, to_list_literal
from playlens.functions.numbers import nan_to_null
from playlens.operators.sizing import (
    UNSPLITTABLE_FILE_PATTERN,
    estimated_bytes,
    max_partition_bytes,
)
from playlens.sources.csv_records import assemble_csv_records

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a directory of CSV files."""
    writer = df.select(
        [_cast_field(field).alias(field.name) for field in df.schema]
    ).write.mode(mode)
    writer.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files whose header matches ``schema``. Fields may span lines, and malformed arrays become null.

    Spark reads a multiline CSV file in a single task, so files larger than one input split are broken into
    records before parsing.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    array_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in array_types else f.dataType)
            for f in schema
        ]
    )
    df = (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(path)
    )
    if estimated_bytes(df) > max_partition_bytes(spark):
        is_large = F.col("_metadata.file_size") > max_partition_bytes(spark)
        is_compressed = F.col("_metadata.file_name").rlike(UNSPLITTABLE_FILE_PATTERN)
        lines_df = (
            spark.read.schema("line string")
            .option("lineSep", "\n")
            .text(path)
            .filter(is_large)
        )
        records_df = assemble_csv_records(
            lines_df.filter(~is_compressed), lines_df.filter(is_compressed)
        )
        df = df.filter(~is_large).union(_parse_records(records_df, csv_schema))
    return df.select(
        [
            (
                from_python_literal(F.col(name), array_types[name]).alias(name)
                if name in array_types
                else name
            )
            for name in schema.names
        ]
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    expected_header = ",".join(schema.names)
    header_matches = F.lower(F.replace("record", F.lit('"'))) == expected_header.lower()
    error_message = F.concat(
        F.lit(
            f"CSV header does not conform to the schema. Expected {expected_header} but found "
        ),
        "record",
    )
    is_data_row = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(F.raise_error(error_message))
    )
    fields = F.from_csv(
        "record", F.lit(schema.toDDL()), {"escape": _CSV_OPTIONS["escape"]}
    )
    return records_df.filter(is_data_row).select(F.inline(F.array(fields)))


def _cast_field(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, ArrayType):
        return to_list_literal(column)
    if isinstance(field.dataType, DoubleType):
        return nan_to_null(column)
    return column
