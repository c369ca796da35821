"""Materialize intermediate tables in shared storage, where they survive executor loss and can be cleaned up early."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.scratch import materialize, saved_briefly

_WRITE_CONF = {
    # A written table no longer needs its upstream shuffle files, which would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


class Workspace(ExitStack):
    """Context manager that deletes its intermediate tables on exit."""

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in shared storage and return a DataFrame that is valid until the workspace exits."""
        with lean_jobs(df.sparkSession):
            return self.enter_context(saved_briefly(df))


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage and return a DataFrame that is valid until the application ends."""
    with lean_jobs(df.sparkSession):
        return materialize(df)


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure jobs to use small Arrow batches and delete their shuffle files on completion."""
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    for key, value in _WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
