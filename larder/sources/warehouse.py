"""Access to the warehouse directory that stores all tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.scratch import create_scratch_dir
from larder.sources.storage import CommitLog, Location
from larder.sources.tables import Table


class Warehouse:
    """Tables under one root directory, named ``<layer>.<table>``. A layer is created with its first table.

    Without a ``root``, the warehouse uses a shared scratch directory that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.location = Location(spark, root or create_scratch_dir(spark, "warehouse"))
        self._registrations = CommitLog(self.location / "_catalog")

    @cached_property
    def database(self) -> str | None:
        """The Spark catalog database that exposes the tables, or None if none has been registered."""
        if not (version := self._registrations.last_number()):
            return None
        database = self._registrations.read(version)["database"]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        return database

    def register(self, database: str) -> None:
        """Register every table as a ``<database>.<table>`` view in the Spark catalog.

        The database name is persisted, so all later builds, loads and streams keep those views up to date.
        """
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is no name for a database")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if database != self.database:
            self._registrations.add(
                self._registrations.last_number() + 1, {"database": database}
            )
            self.database = database
        for table in filter(Table.exists, self.tables()):
            table.register()

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        layer, table_name = name.split(".")
        return Table(
            self.location / layer / table_name,
            self.database and f"`{self.database}`.`{table_name}`",
        )

    def tables(self) -> list[Table]:
        """List the tables in all layers."""
        layers = self.location.names()
        return [
            self.table(f"{layer}.{name}")
            for layer in layers
            for name in (self.location / layer).names()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back from storage."""
        self.table(name).replace(df)
        return self.read(name)
