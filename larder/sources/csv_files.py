"""Lossless CSV I/O that preserves commas, quotes, newlines, surrounding whitespace, and empty strings vs. nulls."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from larder.sources.storage import CommitLog, Location

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# In single-column output a null would be a blank line, which CSV writers and readers skip, so use an explicit marker.
_SINGLE_COLUMN_NULL_MARKER = "\\N"

_EXPORT_COMMENT = "The current CSV export of a larder job"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, one per partition, each with a header row."""
    writer = df.write.options(**_CSV_OPTIONS, **_export_read_options(df.schema))
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header row, failing on any malformed record.

    With a ``schema``, columns are matched by header name or its entry in ``aliases``, in any order.
    Without one, the schema is inferred, which costs an extra pass over the files.
    """
    if schema is None:
        return _csv_reader(spark).option("inferSchema", True).csv(path)
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    headers = _csv_reader(spark).csv(path).columns
    names = [(aliases or {}).get(header, header) for header in headers]
    if missing := [name for name in types if name not in names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    fields = [
        StructField(header, types.get(name, StringType()))
        for header, name in zip(headers, names, strict=True)
    ]
    return (
        _csv_reader(spark)
        .schema(StructType(fields))
        .csv(path)
        .toDF(*names)
        .select(*types)
    )


def export_csv(df: DataFrame, export_dir: str, catalog_name: str | None = None) -> str:
    """Publish ``df`` as the current export in ``export_dir``, superseding any previous one, and return its path.

    Files are written to a new subdirectory that is committed only once the write completes. A failed export
    therefore leaves the previous one usable, and nothing in ``export_dir`` is ever overwritten.

    ``catalog_name`` names a table that other Spark applications can read; it always points to the latest export.
    """
    spark = df.sparkSession
    if catalog_name and spark.catalog.tableExists(catalog_name):
        is_export = spark.catalog.getTable(catalog_name).description == _EXPORT_COMMENT
        if not is_export or spark.table(catalog_name).dtypes != df.dtypes:
            raise ValueError(
                f"{catalog_name} exists and is not an export with these columns"
            )
    root = Location(spark, export_dir)
    commit_log = CommitLog(root / "_exports")
    version = commit_log.last_number() + 1
    export_name = f"export-{version:06d}-{uuid.uuid4().hex[:8]}"
    write_csv(df, (root / export_name).path)
    commit_log.add(version, {"folder": export_name, "schema": df.schema.jsonValue()})
    if catalog_name:
        _register_export_table(root / export_name, catalog_name, df.schema)
    return (root / export_name).path


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export in ``export_dir`` using the schema it was written with."""
    root = Location(spark, export_dir)
    commit_log = CommitLog(root / "_exports")
    if not (version := commit_log.last_number()):
        raise FileNotFoundError(f"There is no export in {export_dir}")
    commit = commit_log.read(version)
    schema = StructType.fromJson(commit["schema"])
    return (
        _csv_reader(spark)
        .options(**_export_read_options(schema))
        .csv((root / commit["folder"]).path, schema)
    )


def _register_export_table(
    location: Location, catalog_name: str, schema: StructType
) -> None:
    spark = location.spark
    if spark.catalog.tableExists(catalog_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {path}",
            name=catalog_name,
            path=location.uri(),
        )
    else:
        options = {
            name: str(value)
            for name, value in (_read_options() | _export_read_options(schema)).items()
        }
        spark.catalog.createTable(
            catalog_name, location.uri(), "csv", schema, _EXPORT_COMMENT, **options
        )


def _export_read_options(schema: StructType) -> dict[str, str]:
    """Return the format options that are fixed for files written by this module and need no auto-detection."""
    return (
        {"lineSep": "\n", "nullValue": _SINGLE_COLUMN_NULL_MARKER}
        if len(schema) == 1
        else {"lineSep": "\n"}
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_read_options())


def _read_options() -> dict[str, str | bool]:
    # Spark reads both empty fields and strings equal to nullValue as null. Using a random nullValue
    # that never matches the data keeps a quoted empty field as an empty string.
    return _CSV_OPTIONS | {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
