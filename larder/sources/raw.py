"""Readers for the two supported raw input layouts. Jobs work with either."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.frames import create_empty_df
from larder.sources import schemas
from larder.sources.csv_files import scan_csv
from larder.sources.days import repartition_by_day, get_small_partition_session
from larder.sources.storage import Location


@dataclass(frozen=True)
class RawData(ABC):
    """Base reader for the feeds and lookup tables under ``root``.

    ``readable`` maps a feed to the paths under ``root`` to read instead of the whole feed, for example when
    :func:`larder.sources.screening.validate_files` has found corrupt files in it. ``batch_bytes`` limits how
    much of a backlog a stream processes in one micro-batch.
    """

    spark: SparkSession
    root: str
    readable: Mapping[str, Sequence[str]] = field(default_factory=dict)
    batch_bytes: int = 256 << 30

    @abstractmethod
    def relative_path(self, name: str) -> str:
        """Return the path of an input relative to ``root``."""

    def location(self, name: str) -> Location:
        """Return the storage location of an input."""
        return Location(self.spark, self.root) / self.relative_path(name)

    def for_copying(self) -> "RawData":
        """Return a reader whose scan partitions are small enough for a day-partitioned write without a shuffle."""
        return replace(self, spark=get_small_partition_session(self.spark))

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if any of the given inputs is missing."""
        if missing := [
            self.relative_path(name)
            for name in names
            if not self.location(name).exists()
        ]:
            raise FileNotFoundError(
                f"Raw input is absent from {self.root}: {', '.join(missing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema."""
        return self._scan(name, self.spark.read.schema(schemas.SCHEMAS[name]))

    def read_arrivals(
        self, feed: str, start: date = date.min, stop: date = date.max
    ) -> DataFrame:
        """Read the rows of a feed that arrived between ``start`` (inclusive) and ``stop`` (exclusive)."""
        partition_column = schemas.PARTITION_COLUMNS[feed]
        return self.read(feed).where(
            f"{partition_column} >= DATE '{start}' AND {partition_column} < DATE '{stop}'"
        )

    def read_as_found(self, feed: str) -> DataFrame:
        """Read a feed with the merged schema of its files, including undeclared columns. This reads every footer."""
        return self._scan(feed, self.spark.read.option("mergeSchema", True))

    def stream(self, feed: str) -> DataFrame:
        """Read a feed as a file stream, picking up new files regardless of their age."""
        location = self.location(feed)
        # The file source accepts a directory or a glob pattern, but not the plain path of a single file.
        path = (
            location.path
            if location.is_folder()
            else re.sub(r"([^/]+)$", r"{\1}", location.path)
        )
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        )
        # Micro-batches put the partition column last, even if no partition existed when the stream started.
        declared_schema = StructType.fromDDL(schemas.SCHEMAS[feed])
        stream_schema = StructType(
            sorted(
                declared_schema,
                key=lambda column: column.name == schemas.PARTITION_COLUMNS[feed],
            )
        )
        return self._traced(reader.schema(stream_schema).parquet(path)).select(
            *declared_schema.names
        )

    def _scan(self, name: str, reader: DataFrameReader) -> DataFrame:
        location = self.location(name)
        readable_paths = self._readable_paths(name)
        if readable_paths is None:
            self.require([name])
            return self._traced(reader.parquet(location.path))
        if not readable_paths:
            return create_empty_df(
                self.spark, StructType.fromDDL(schemas.SCHEMAS[name])
            )
        paths = (
            _escape_glob((Location(self.spark, self.root) / path).path)
            for path in readable_paths
        )
        return self._traced(reader.option("basePath", location.path).parquet(*paths))

    def _readable_paths(self, name: str) -> Sequence[str] | None:
        return self.readable.get(name)

    def _traced(self, df: DataFrame) -> DataFrame:
        return df


class TableFolder(RawData):
    """Layout with one Parquet table per input, ``<name>.parquet``, storing arrival day and source file as columns."""

    def relative_path(self, name: str) -> str:
        return f"{name}.parquet"


class LandingZone(RawData):
    """Layout delivered by the source systems: Parquet feeds partitioned by arrival day, and CSV lookup tables."""

    def relative_path(self, name: str) -> str:
        if name in schemas.EVENT_FEEDS:
            return f"raw/{name}"
        if name in schemas.CHANGE_LOGS:
            return f"raw/erp_cdc/{name}"
        return "_manifest" if name == schemas.MANIFEST else f"reference/{name}.csv"

    def read(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            return super().read(name)
        self.require([name])
        location = self.location(name)
        paths = [location.path]
        if name == schemas.MANIFEST:
            # Each load may add its own manifest file.
            paths = [
                (location / part).path
                for part in location.names()
                if part.startswith(name)
            ] or paths
        return scan_csv(
            self.spark, paths, schemas.SCHEMAS[name], schemas.HEADER_ALIASES
        )

    def read_arrivals(
        self, feed: str, start: date = date.min, stop: date = date.max
    ) -> DataFrame:
        """Prune partitions before listing their files, so the cost does not grow with the feed's history."""
        self.require([feed])
        feed_dir = self.relative_path(feed)
        paths = self.readable.get(
            feed, [f"{feed_dir}/{name}" for name in self.location(feed).names()]
        )
        start_path, stop_path = (
            f"{feed_dir}/{schemas.PARTITION_COLUMNS[feed]}={day}"
            for day in (start, stop)
        )
        return replace(
            self,
            readable={feed: [path for path in paths if start_path <= path < stop_path]},
        ).read(feed)

    def append(self, feed: str, df: DataFrame, arranged: bool = False) -> None:
        """Append rows to a feed's daily partitions, writing one file for a small day and many for a large one.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by day.
        """
        partition_column = schemas.PARTITION_COLUMNS[feed]
        df = df if arranged else repartition_by_day(df, partition_column)
        df.write.mode("append").partitionBy(partition_column).parquet(
            self.location(feed).path
        )

    def _traced(self, df: DataFrame) -> DataFrame:
        """Fill null ``source_path`` values in event rows with their input file, as ``<feed>/<partition>/<file>``."""
        if "source_path" not in df.columns:
            return df
        input_file = F.substring_index("_metadata.file_path", "/", -3)
        return df.withColumn("source_path", F.coalesce("source_path", input_file))


def open_raw(spark: SparkSession, root: str) -> RawData:
    """Detect the layout of the raw input under ``root`` and return the matching reader."""
    is_landing_zone = (Location(spark, root) / "raw").is_folder()
    return LandingZone(spark, root) if is_landing_zone else TableFolder(spark, root)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
