"""Bucketed intermediate tables that preserve their partitioning.

A checkpoint loses its partitioning information, so every join with it needs another shuffle. With a
bucketed table, joins and aggregations on the bucket key read each bucket directly, and only the
other side of a join is shuffled. Its storage is also compressed and columnar.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridetrace.session import new_work_dir, get_shuffle_partitions


class BucketedTable(AbstractContextManager):
    """A Parquet table in a new directory at ``path``, bucketed and sorted by ``key``.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there until the
    ``with`` block exits. Its files, and DataFrames returned by ``read``, stay valid afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: Sequence[str],
        path: str | None = None,
        **options: str,
    ):
        self.key = list(key)
        self._spark = spark
        self._name = f"ridetrace_{uuid.uuid4().hex}"
        self._options = {**options, "path": path or new_work_dir(spark, "buckets")}

    def append(self, df: DataFrame, in_place: bool = False) -> Observation:
        """Append ``df`` as one file per bucket and return an observation with the ``rows`` count.

        There is one bucket per shuffle partition, so the output of an aggregation or a sort-merge
        join on the key is written without another shuffle. ``in_place`` always skips the shuffle:
        each task then writes a file for every bucket it has rows for, so it should hold few keys.
        """
        num_buckets = get_shuffle_partitions(df)
        observation = Observation()
        partitioned_df = df if in_place else df.repartition(num_buckets, *self.key)
        partitioned_df = partitioned_df.observe(observation, F.count("*").alias("rows"))
        writer = partitioned_df.write.bucketBy(num_buckets, *self.key).sortBy(*self.key)
        writer.saveAsTable(self._name, "parquet", "append", **self._options)
        return observation

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self._spark.table(self._name)

    def __exit__(self, *_) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")


def materialize_bucketed(
    df: DataFrame,
    key: Sequence[str],
    path: str | None = None,
    in_place: bool = False,
    **options: str,
) -> DataFrame:
    """Materialize ``df`` as a ``BucketedTable``, by default in the shared work directory."""
    with BucketedTable(df.sparkSession, key, path, **options) as table:
        table.append(df, in_place)
        return table.read()
