"""Streaming queries over a data directory. Each streams its input files and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.session import new_work_dir
from ridetrace.sources.tables import read_table, table_path
from ridetrace.streaming import legs
