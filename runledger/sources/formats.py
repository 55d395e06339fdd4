"""Supported file formats and the options needed for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
}


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Format {file_format!r} is not one of {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**_get_format_options(file_format))


def file_reader(
    spark: SparkSession, file_format: str, schema: StructType
) -> DataFrameReader:
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_get_format_options(file_format))
    )
    if file_format == "csv":
        # Unquoted empty fields are always read as null. A null sentinel that matches no real value
        # prevents quoted empty strings from being read as null too.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.option("mode", "FAILFAST")
