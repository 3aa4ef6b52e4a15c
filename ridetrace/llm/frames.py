"""DataFrame steps that the corpus operators share. None of them runs Python on executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.session import new_work_dir, get_shared_dir, get_shuffle_partitions
from ridetrace.sources.storage import Location

NULL_ID_SENTINEL = 2**63 - 1

_BLOCK_ROWS = 4096
_HOT_KEYS_PER_PARTITION = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_folders: ContextVar[ExitStack | None] = ContextVar(
    "interim_folders", default=None
)
_active_writers: dict[SparkSession, list[str]] = {}
_active_writers_lock = Lock()


def stored(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once into a table in the shared folder, and free the shuffles behind it."""
    spark = rows.sparkSession
    folder = _create_work_folder(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def _create_work_folder(spark: SparkSession, purpose: str) -> str:
    if interim := _temp_folders.get():
        staging = Location(spark, get_shared_dir(spark)).staging_folder()
        return str(interim.enter_context(staging) / purpose)
    return new_work_dir(spark, purpose)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a write's shuffle files. The last of concurrent writers undoes that."""
    with _active_writers_lock:
        _active_writers.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _active_writers[spark].pop())


@contextmanager
def interim_tables() -> Iterator[None]:
    """The tables that are stored within the block are removed at its end."""
    with ExitStack() as interim, _temp_folder_scope(interim):
        yield


@contextmanager
def _temp_folder_scope(interim: ExitStack) -> Iterator[None]:
    outer = _temp_folders.set(interim)
    try:
        yield
    finally:
        _temp_folders.reset(outer)


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator: store what ``step`` returns, then remove the tables that it stored on the way."""

    @wraps(step)
    def run(*arguments, **options) -> DataFrame:
        with ExitStack() as interim:
            with _temp_folder_scope(interim):
                result = step(*arguments, **options)
            return stored(result, step.__name__.strip("_"))

    return run


def document_key(docs: DataFrame) -> Column:
    """What tells documents apart, even if ids repeat or are null. Keys sort by id, null last.

    ``version`` is a hash of the text, whose sign bit says that the id isn't null.
    """
    number = docs["doc_id"].cast("bigint")
    digest = F.hash(F.coalesce(docs["text"], F.lit("")))
    has_id = F.shiftleft(number.isNotNull().cast("int"), 31)
    return F.struct(
        F.coalesce(number, F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.shiftrightunsigned(digest, 1).bitwiseOR(has_id).alias("version"),
    )


def document_id(key: str) -> Column:
    """The ``doc_id`` in the column of document keys called ``key``."""
    return F.expr(f"IF({key}.version < 0, {key}.id, NULL)")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Each row's key as ``doc``, and its ``text``."""
    return docs.select(document_key(docs).alias("doc"), "text")


def bucket_by_document(docs: DataFrame) -> DataFrame:
    """Each document's key ``doc``, its ``text``, and all its columns packed into ``row``.

    The rows are shuffled once, into a compressed table bucketed by ``doc``. Whatever is found out
    about them later is joined to that table, so the texts never travel again.
    """
    others = F.struct("*").withField("text", F.lit(""))
    rows = docs.select(document_key(docs).alias("doc"), "text", others.alias("row"))
    spark = docs.sparkSession
    with _shuffle_cleanup_enabled(spark):
        return materialize_bucketed(
            rows, ["doc"], _create_work_folder(spark, "documents"), compression="zstd"
        )


def join_document_results(
    docs: DataFrame, findings: DataFrame, key: Column
) -> DataFrame:
    """Each document, packed into ``row`` so that no name can clash, with its row of ``findings``.

    ``findings`` has at most one narrow row per ``doc``, which is matched with ``key``. Documents
    are never shuffled: each task stores its own, in numbered blocks of a bucketed table. Only their
    keys travel to the findings, and those come back as one array per block.
    """
    spark = docs.sparkSession
    number = F.monotonically_increasing_id().alias("number")
    placed = docs.select(
        F.struct("*").alias("row"), key.alias("doc"), number
    ).selectExpr(
        "row",
        "doc",
        f"number DIV {_BLOCK_ROWS} AS block",
        f"int(number % {_BLOCK_ROWS}) AS place",
    )
    with _shuffle_cleanup_enabled(spark):
        folder = _create_work_folder(spark, "blocks")
        placed = materialize_bucketed(
            placed, ["block"], folder, in_place=True, compression="zstd"
        )
    names = findings.drop("doc").columns
    in_order = F.sort_array(F.collect_list(F.struct("place", *names))).alias("found")
    found = (
        placed.drop("row").join(findings, "doc", "left").groupBy("block").agg(in_order)
    )
    own = (F.expr("found[place]")[name].alias(name) for name in names)
    return placed.join(found.hint("merge"), "block").select("doc", "row", *own)


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """The fields of ``row`` as columns, with ``results`` added or replacing their namesakes."""
    row = F.col("row")
    columns = {
        name.lower(): row[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the one row per ``key`` of ``table``, however many of them share a key.

    Rows are salted by ``spread_by``, and a row of ``table`` is copied to just the salts that ask
    for it. ``rows`` is read twice.
    """
    rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(rows))
    )
    copies = rows.select(key, "_salt").distinct().join(table, key)
    return rows.join(copies, [key, "_salt"], how).drop("_salt")


def salt_cells(rows: DataFrame, lanes: Column, spread_by: str) -> DataFrame:
    """Split each ``cell`` by a new field ``lane``: residents are in all, a ``visitor`` in one.

    Every visitor so still meets every resident once, and no task has to stream all visitors.
    """
    own = F.array(F.pmod(F.hash(spread_by), lanes))
    every = F.sequence(F.lit(0), lanes - 1)
    dealt = rows.withColumn(
        "_lane", F.explode(F.when(F.col("visitor"), own).otherwise(every))
    )
    return dealt.withColumn(
        "cell", F.col("cell").withField("lane", F.col("_lane"))
    ).drop("_lane")


def salt_skewed_cells(rows: DataFrame, lane_rows: int, spread_by: str) -> DataFrame:
    """``in_lanes`` with a lane per ``lane_rows`` visitors. ``rows`` is read up to three times."""
    lanes = F.ceil(F.count("*") / lane_rows).alias("_lanes")
    busy = stored(
        rows.filter("visitor").groupBy("cell").agg(lanes).filter("_lanes > 1"), "lanes"
    )
    if busy.isEmpty():
        return salt_cells(rows, F.lit(1), spread_by)
    rows = salted_join(rows, busy, "cell", spread_by, how="left")
    return salt_cells(rows, F.coalesce("_lanes", F.lit(1)), spread_by).drop("_lanes")


def filter_duplicate_keys(rows: DataFrame, key: str, **facts: Column) -> DataFrame:
    """The rows whose ``key`` another row has too, with the aggregates ``facts`` of that key.

    The commonest keys, a few per shuffle partition, are broadcast. Any other key then holds only a
    fraction of one partition's rows, and is joined as usual. ``rows`` is read three times.
    """
    named = (fact.alias(name) for name, fact in facts.items())
    repeated = (
        rows.groupBy(key).agg(F.count("*").alias("_rows"), *named).filter("_rows > 1")
    )
    repeated = stored(repeated, "repeated-keys")
    most = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows)
    hot = F.broadcast(repeated.orderBy(F.desc("_rows"), key).limit(most))
    others = rows.join(hot, key, "left_anti").join(repeated, key)
    return others.unionByName(rows.join(hot, key)).drop("_rows")


def with_running_total(
    rows: DataFrame, value: str, by: Sequence[str], order: Sequence[str], purpose: str
) -> DataFrame:
    """Add ``running_total``: the sum of ``value`` up to and including each row of its group.

    ``by`` and ``order`` together must be unique. The rows are cut into ranges of similar size, so
    a large group is summed by many tasks, each starting from the total of the ranges before it.
    """
    ranged = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    part = F.struct("_range", *by).alias("_part")
    ranged = stored(ranged, purpose).select("*", part).drop("_range")
    earlier = (
        Window.partitionBy(F.col("_part").withField("_range", F.lit(0)))
        .orderBy("_part._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    starts = totals.select("_part", F.sum("_total").over(earlier).alias("_start"))
    so_far = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.coalesce("_start", F.lit(0)) + F.sum(value).over(so_far)
    return ranged.join(starts, "_part").select(
        *rows.columns, total.alias("running_total")
    )
