"""Catalog-table writers: replace, publish with skip-if-empty, and merge by key.

Tables live in the session's catalog (its warehouse folder on the cluster's
shared storage).  Spark has no MERGE for plain Parquet tables, so
``merge_by_key`` rewrites only what a batch touches: the target is
partitioned by a coarse bucket of the key, the touched buckets are read back
(partition pruning) and merged with the new rows, and ``replace_partitions``
puts them in place of the old ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.current import latest_by_key
from orderlake.session import ensure_database, qualified, shared_dir


def table_location(spark: SparkSession, database: str | None, table: str) -> str:
    """Folder of a table: ``<database location>/<table>``."""
    db = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
    return f"{db.locationUri.rstrip('/')}/{table}"


def _holds_data(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path)) and len(fs.listStatus(jvm_path)) > 0


def _write_completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ended: a stopped one leaves temporary files, but no mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark))


def table_exists(spark: SparkSession, database: str | None, table: str) -> bool:
    """Whether the table exists, registering it again when a session whose
    catalog did not survive (a local, in-memory catalog) left its files at
    the table's location.  Stored tables are external Parquet tables at a
    fixed location, so their data outlives any one catalog.  What a stopped
    first write left there is no table."""
    name = f"{database}.{table}" if database else table
    if spark.catalog.tableExists(name):
        return True
    if database and not spark.catalog.databaseExists(database):
        return False
    location = table_location(spark, database, table)
    if not _write_completed(spark, location):
        return False
    quoted = qualified(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} USING parquet LOCATION '{location}'")
    if _is_partitioned(spark, quoted):
        spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")
    return True


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return any(r[0] == "# Partition Information" for r in rows)


def save_table(df: DataFrame, table: str, database: str | None = None, partition_by: list[str] | None = None,
               fmt: str = "parquet", options: dict | None = None) -> str:
    """Replace ``table`` (data and schema) with ``df``, stored at the table's
    fixed location under its database folder."""
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    writer = (df.write.mode("overwrite").format(fmt).options(**(options or {}))
                .option("partitionOverwriteMode", "static")
                .option("path", table_location(spark, database, table)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def conform_schema(df: DataFrame, keep_decimals: bool = False) -> DataFrame:
    """Cast every column to one of the warehouse types: bigint, double,
    timestamp_ntz or string.  Nested values are written as JSON text."""
    out = []
    for field in df.schema.fields:
        c, dtype = F.col(f"`{field.name}`"), field.dataType
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            c = c.cast("bigint")
        elif isinstance(dtype, T.DecimalType):
            c = c if keep_decimals else c.cast("double")
        elif isinstance(dtype, (T.FloatType, T.DoubleType)):
            c = c.cast("double")
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = c.cast("timestamp_ntz")
        elif isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)


def overwrite_table(df: DataFrame, table: str, database: str | None = None,
                    fmt: str = "parquet", options: dict | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Create the database if missing and replace ``table`` (data and schema)."""
    return save_table(df, table, database, partition_by, fmt, options)


def write_counted(df: DataFrame, table: str, database: str | None = None) -> int:
    """Replace ``table`` with ``df`` and return the rows written, counted by
    an observation on the write itself rather than by a second scan."""
    observation = Observation(f"rows_{table}")
    save_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), table, database)
    return int(observation.get["rows"])


def publish(tables: dict[str, DataFrame | None], database: str | None = None,
            conform: bool = True) -> DataFrame:
    """Publish named tables one by one, skipping any that is None or empty.

    A skipped table keeps whatever it held before.  Returns one row per table:
    ``table``, ``status`` (``loaded`` or ``skipped_empty``) and ``rows``.
    """
    spark = None
    report = []
    for name, df in tables.items():
        if df is None:
            report.append((name, "skipped_empty", 0))
            continue
        spark = df.sparkSession
        if df.isEmpty():
            report.append((name, "skipped_empty", 0))
            continue
        out = conform_schema(df, keep_decimals=True) if conform else df
        report.append((name, "loaded", write_counted(out, name, database)))
    if spark is None:
        spark = SparkSession.getActiveSession()
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def _pending_folder(spark: SparkSession, database: str | None, table: str) -> str:
    """Where replacements of a table's partitions are kept until they are in place."""
    return f"{table_location(spark, database, table)}__replacements"


def _empty_partitions(name: str, rows: DataFrame, folder: str) -> None:
    """Clear the touched partitions that no row is left for."""
    touched = rows.sparkSession.read.parquet(f"{folder}/touched")
    column, = touched.columns
    for value, in touched.join(rows.select(column), column, "left_anti").collect():  # one row per partition
        others = ", ".join(f"`{c}`" for c in rows.columns if c != column)
        touched.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {value}) "
                                 f"SELECT {others} FROM parquet.`{folder}/rows` WHERE false")


def _put_in_place(spark: SparkSession, database: str | None, table: str, folder: str) -> None:
    name, location = qualified(database, table), table_location(spark, database, table)
    partitions = [c.name for c in spark.catalog.listColumns(f"{database}.{table}" if database else table) if c.isPartition]
    rows = spark.read.schema(spark.table(name).schema).parquet(f"{folder}/rows")
    # One task, and so one file, for each partition unless it is large.
    (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(location))
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    if _holds_data(spark, f"{folder}/touched"):
        _empty_partitions(name, rows, folder)
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/done")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()


def replace_partitions(rows: DataFrame, table: str, database: str | None = None,
                       touched: DataFrame | None = None) -> None:
    """Replace the partitions of ``table`` that ``rows`` has; all others stay.
    Of the partitions in ``touched`` (one numeric column), those without rows are emptied.

    The rows are written beside the table first.  If the job stops while they
    are put in place, ``stored_table`` finishes the replacement.
    """
    spark = rows.sparkSession
    folder = f"{_pending_folder(spark, database, table)}/{uuid.uuid4().hex}"
    if touched is not None:
        touched.distinct().write.parquet(f"{folder}/touched")
    rows.select(*spark.table(qualified(database, table)).columns).write.parquet(f"{folder}/rows")
    _put_in_place(spark, database, table, folder)
    own = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/rows")
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def stored_table(spark: SparkSession, database: str | None, table: str) -> DataFrame | None:
    """The table, or None if there is none yet.  Replacements that an earlier
    job had written but not put in place are finished first."""
    if not table_exists(spark, database, table):
        return None
    root = _pending_folder(spark, database, table)
    if _holds_data(spark, root):
        path = spark._jvm.org.apache.hadoop.fs.Path
        files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        folders = sorted((f.getModificationTime(), f.getPath().toString()) for f in files.listStatus(path(root)))
        for _, folder in folders:
            if files.exists(path(f"{folder}/rows/_SUCCESS")) and not files.exists(path(f"{folder}/done")):
                _put_in_place(spark, database, table, folder)
    return spark.table(qualified(database, table))


def touched_partitions(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """The stored rows in partitions that ``incoming`` has.  A literal range
    prunes the scan whatever join follows.  The partitions' values are sent to
    the stored rows, which would otherwise all go to one task a partition."""
    low, high = incoming.agg(F.min(column), F.max(column)).first()
    same = incoming.select(column).distinct()
    return stored.where(F.col(column).between(low, high) | F.col(column).isNull()) \
                 .join(F.broadcast(same.withColumnRenamed(column, "_touched")), F.col(column).eqNullSafe(F.col("_touched")), "left_semi")


def merge_by_key(incoming: DataFrame, table: str, keys: list[str], order_cols: list,
                 database: str | None = None, bucket_col: str | None = None,
                 bucket_expr: F.Column | None = None, keys_once: bool = False) -> str:
    """Upsert ``incoming`` into ``table``: per key, the row that sorts first by
    ``order_cols`` wins among the stored and the incoming rows.

    With ``bucket_col``/``bucket_expr`` the table is partitioned by that bucket
    and only buckets present in ``incoming`` are rewritten.  ``keys_once`` says
    that ``incoming`` has one row a key, so that a first load is written as it is.
    """
    spark = incoming.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    shared_dir(spark)
    if bucket_col:
        incoming = incoming.withColumn(bucket_col, bucket_expr)
    stored = stored_table(spark, database, table)
    if stored is None:
        save_table(incoming if keys_once else latest_by_key(incoming, keys, order_cols), table, database,
                   [bucket_col] if bucket_col else None)
        return name
    columns = stored.columns
    if bucket_col:
        incoming = incoming.checkpoint()
        stored = touched_partitions(stored, incoming, bucket_col)
    merged = latest_by_key(stored.unionByName(incoming.select(*columns)), keys, order_cols)
    if bucket_col:
        replace_partitions(merged, table, database)
    else:
        # The merged rows are read from the table being replaced, so they are
        # written to the shared folder first.
        save_table(merged.select(*columns).checkpoint(eager=True), table, database)
    return name


def replace_key_groups(incoming: DataFrame, table: str, keys: list[str], database: str | None = None,
                       bucket_col: str = "key_bucket", buckets: int = 64,
                       replaced: DataFrame | None = None) -> str:
    """Replace, in ``table``, every row whose key appears in ``incoming`` by
    the incoming rows of that key (null equal to null); rows of other keys
    stay as they are.  ``replaced`` names the keys to replace where some of
    them may have no rows any more.

    The table is partitioned by a hash bucket of the key, and only buckets
    holding incoming keys are read back and rewritten (dynamic partition
    overwrite), so a small batch does not rewrite a large table.
    """
    spark = incoming.sparkSession
    ensure_database(spark, database)
    shared_dir(spark)
    name = qualified(database, table)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    incoming = incoming.withColumn(bucket_col, bucket)
    stored = stored_table(spark, database, table)
    if stored is None:
        save_table(incoming, table, database, [bucket_col])
        return name
    columns = stored.columns
    incoming = incoming.checkpoint()
    replaced = incoming if replaced is None else replaced.withColumn(bucket_col, bucket).checkpoint()
    touched = replaced.select(bucket_col)
    stored = touched_partitions(stored, replaced, bucket_col)
    replaced = replaced.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same_key = None
    for k in keys:
        cond = stored[k].eqNullSafe(replaced[f"_new_{k}"])
        same_key = cond if same_key is None else same_key & cond
    kept = stored.join(replaced, same_key, "left_anti")
    replace_partitions(kept.select(*columns).unionByName(incoming.select(*columns)), table, database, touched)
    return name
