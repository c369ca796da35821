"""Ad hoc SQL queries. Each exported result is returned with the statement that produced it."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from larder.models.catalog import (
    CLEAN,
    MARTS,
    get_models_in_layers,
    read_models,
    get_model_table,
)
from larder.session import create_isolated_session
from larder.sources.csv_files import export_csv, read_export
from larder.sources.warehouse import Warehouse

# Matches the logical plan nodes for TRANSFORM, reflect, try_reflect and java_method.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
_METADATA_QUERY_PATTERN = re.compile(
    r"(DESC|DESCRIBE|SHOW\s+(TABLES|VIEWS|COLUMNS))\b", re.IGNORECASE
)
_EXPLAIN_PREFIX = re.compile(
    r"(EXPLAIN(\s+(EXTENDED|FORMATTED|COST|CODEGEN))?\b)?", re.IGNORECASE
)


class StatementError(ValueError):
    """Raised when a statement is rejected or fails. The warehouse and the session are left unchanged."""


@dataclass(frozen=True)
class QueryResult:
    """The executed statement, its result, and the directory of the CSV export."""

    query_text: str
    rows: DataFrame
    csv_path: str


class ReadOnlySqlRunner:
    """Runs read-only Spark SQL on a snapshot of the clean and marts tables taken when the runner is created.

    Tables are referenced as ``fact_sales`` or ``marts.fact_sales`` and are registered only in the runner's session.
    The runner guards against mistakes; it is no substitute for storage permissions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        built_models = [
            model.name
            for model in get_models_in_layers(CLEAN, MARTS)
            if get_model_table(warehouse, model.name).exists()
        ]
        if not built_models:
            raise FileNotFoundError(
                f"No clean or marts table has been built in {warehouse.location.path}"
            )
        # Disable querying files directly by path in this session.
        self._session = create_isolated_session(
            warehouse.spark, {"spark.sql.runSQLOnFiles": "false"}
        )
        self.tables = read_models(
            Warehouse(self._session, warehouse.location.path), built_models
        )
        for name, df in self.tables.items():
            df.createTempView(name)

    def query(
        self, query_text: str, args: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return a statement's result as a lazy DataFrame. ``args`` binds its ``:name`` parameters.

        ``SHOW TABLES``, ``SHOW COLUMNS`` and ``DESCRIBE`` run as is. Any other statement, with or without
        ``EXPLAIN``, is wrapped in parentheses, where Spark's grammar does not allow DDL or DML.
        """
        statement = _normalize_statement(query_text)
        if is_query := not _METADATA_QUERY_PATTERN.match(statement):
            prefix = _EXPLAIN_PREFIX.match(statement)[0]
            statement = f"{prefix} (\n{statement.removeprefix(prefix)}\n)"
        try:
            result_df = self._session.sql(statement, args=dict(args or {}))
        except ParseException as error:
            raise StatementError(
                f"Only a single, well-formed query is accepted. {error.getMessage()}"
            ) from error
        except PySparkException as error:
            raise StatementError(error.getMessage()) from error
        if is_query and _CODE_EXECUTION_PATTERN.search(
            result_df._jdf.queryExecution().analyzed().toJSON()
        ):
            raise StatementError(
                "A query may not call scripts or Java methods, since they could change files"
            )
        return result_df

    def answer(
        self, query_text: str, export_dir: str, args: Mapping[str, Any] | None = None
    ) -> QueryResult:
        """Run a statement and export its result as CSV with a header."""
        result_df = self.query(query_text, args)
        try:
            csv_path = export_csv(result_df, export_dir)
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(str(error)) from error
        return QueryResult(query_text, read_export(self._spark, export_dir), csv_path)


def _normalize_statement(query_text: str) -> str:
    """Strip comments, the trailing semicolon and layer qualifiers, which temporary views do not support."""
    quoted_pattern = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
    comment_pattern = r"--[^\n]*|/\*(?!\+).*?\*/"
    layer_pattern = "|".join(
        rf"(?:`{model.layer}`|\b{model.layer})\s*\.(?=\s*`?{model.name}\b)"
        for model in get_models_in_layers(CLEAN, MARTS)
    )
    pattern = re.compile(
        f"{layer_pattern}|({quoted_pattern})|{comment_pattern}",
        re.IGNORECASE | re.DOTALL,
    )
    return (
        pattern.sub(lambda match: match[1] or " ", query_text).strip().removesuffix(";")
    )
