"""Tests for reading warehouse tables and exports through the Spark catalog, as other applications would."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from larder.incremental.loads import Load, load_history
from larder.models.catalog import materialize, get_model_table
from larder.sources.csv_files import export_csv
from larder.sources.warehouse import Warehouse
from tests.comparing import assert_matches, values
from tests.records import outlet

MONDAY = date(2025, 7, 14)
TUESDAY = date(2025, 7, 15)


def test_catalog_table_has_no_duplicates_after_builds_and_loads(
    spark, tables, warehouse
):
    raw = tables(
        outlet_master=[outlet("I", "2025-01-01", 1), outlet("D", "2025-03-01", 3)]
    )
    materialize(raw, warehouse, ["dim_outlet"])
    warehouse.register("shop")
    reopened = Warehouse(spark, warehouse.location.path)
    materialize(raw, reopened, ["dim_outlet"])
    assert values(spark.newSession().table("shop.dim_outlet"), "channel") == ["GT"]

    load_history(
        tables(outlet_master=[outlet("U", "2025-02-01", 2, "MT")]),
        reopened,
        Load(1),
        "dim_outlet",
    )
    table = get_model_table(reopened, "dim_outlet")
    catalog_df = spark.newSession().table("shop.dim_outlet")
    assert (values(catalog_df, "channel"), catalog_df.dtypes) == (
        ["GT", "MT"],
        table.read().dtypes,
    )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.location.path)


def test_catalog_reflects_empty_table_and_overwritten_and_null_partitions(
    spark, warehouse
):
    def make_df(values_sql):
        return spark.sql(
            f"SELECT CAST(day AS date) AS day, name FROM VALUES {values_sql} AS things(day, name)"
        )

    warehouse.register("pantry")
    table = warehouse.table("marts.things")
    table.replace(make_df("(NULL, 'none')").limit(0), "day")
    assert_matches(spark.table("pantry.things"), table.read())
    table.amend(
        make_df(f"('{MONDAY}', 'kept'), ('{TUESDAY}', 'gone'), (NULL, 'gone')"), "day"
    )
    table.amend(make_df("(NULL, 'new')"), "day", replace_days={TUESDAY, None})
    assert values(spark.table("pantry.things")) == [(MONDAY, "kept"), (None, "new")]


def test_export_table_contains_only_latest_export(spark, tmp_path):
    def make_df(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "id int, text string")

    export_csv(make_df("old"), str(tmp_path), "latest_texts")
    assert values(spark.table("latest_texts"), "text") == ["old"]
    export_csv(make_df("", ' a,\n"b"', None), str(tmp_path), "latest_texts")
    assert values(spark.table("latest_texts"), "text") == ["", ' a,\n"b"', None]
    with pytest.raises(ValueError, match="not an export with these columns"):
        export_csv(spark.range(1), str(tmp_path), "latest_texts")
