"""Catalog tables as the load target of ETL and ELT jobs.

Tables are Parquet folders below their database's location, registered as
external tables, so a rerun (even from a new session whose catalog has not
seen the table) replaces the content instead of appending to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if needed; return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def write_table(df: DataFrame, name: str) -> None:
    """Store ``df`` as table ``database.table``, replacing earlier content.

    Every call writes a new folder and then points the table at it, so readers
    and other writers of the table are never disturbed; the last switch wins.
    Folders of earlier content stay until the table's owner removes them.
    """
    spark = df.sparkSession
    database, table = name.split(".", 1)
    folder = f"{ensure_database(spark, database)}/{table}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    full_name = f"`{database}`.`{table}`"
    if (spark.catalog.tableExists(f"{database}.{table}")
            and spark.table(full_name).schema.simpleString() != df.schema.simpleString()):
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full_name} USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{folder}'")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds for one write."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


_PART = "_part"  # partition column of tables stored by part
_ROWS = "qualis.rows."  # table properties that hold each part's fingerprint


def store_by_part(source: DataFrame, name: str, by: str, build: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> list[str]:
    """Store ``build(source)`` as a table divided by column ``by``, rewriting only parts whose source rows changed.

    One aggregation gives each part of ``source`` a fingerprint of its rows, in
    any order and with repeats. Parts whose fingerprint equals the one noted at
    the table are neither built nor written; parts that no longer occur are
    dropped. ``build`` must treat each part on its own and keep ``by``. Null and
    empty values of ``by`` share a part.

    Returns the values of ``by`` whose parts were rewritten or dropped.
    """
    spark = source.sparkSession
    database, table = name.split(".", 1)
    full_name = f"`{database}`.`{table}`"
    part = F.concat(F.lit("="), F.coalesce(F.col(f"`{by}`").cast("string"), F.lit("")))
    columns = [F.col(f"`{c}`") for c in source.columns]
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns])  # a null alone leaves a hash as it is
    counted = source.select(part.alias("part"), row_hash.cast("decimal(38,0)").alias("hash")).groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hash").alias("hashes")).collect()  # one row per part
    now = {row.part: f"{row.n}:{row.hashes}" for row in counted}

    shaped = build(source).select("*", part.alias(_PART))
    if spark.catalog.tableExists(name) and spark.table(full_name).schema.simpleString() != shaped.schema.simpleString():
        spark.sql(f"DROP TABLE {full_name}")
    if not spark.catalog.tableExists(name):
        folder = f"{ensure_database(spark, database)}/{table}/{uuid.uuid4().hex}"
        columns_sql = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in shaped.schema)
        spark.sql(f"CREATE TABLE {full_name} ({columns_sql}) USING parquet PARTITIONED BY ({_PART}) LOCATION '{folder}'")
    noted = {row.key.removeprefix(_ROWS): row.value for row in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()
             if row.key.startswith(_ROWS)}

    changed = sorted(p for p in now if noted.get(p) != now[p])
    gone = sorted(noted.keys() - now.keys())
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if stale := [quoted(_ROWS + p) for p in (*changed, *gone) if p in noted]:  # a run that fails leaves no false note
        spark.sql(f"ALTER TABLE {full_name} UNSET TBLPROPERTIES ({', '.join(stale)})")
    for p in gone:
        spark.sql(f"INSERT OVERWRITE TABLE {full_name} PARTITION ({_PART} = {quoted(p)}) "
                  "SELECT * FROM {none}", none=shaped.drop(_PART).limit(0))
        spark.sql(f"ALTER TABLE {full_name} DROP IF EXISTS PARTITION ({_PART} = {quoted(p)})")
    if changed:
        rows = build(source.where(part.isin(changed))).select("*", part.alias(_PART))
        with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.insertInto(name, overwrite=True)
        notes = ", ".join(f"{quoted(_ROWS + p)} = {quoted(now[p])}" for p in changed)
        spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES ({notes})")
    return [p[1:] for p in (*changed, *gone)]


def read_parts(spark: SparkSession, name: str) -> DataFrame:
    """Read back a table stored by part."""
    return read_table(spark, name).drop(_PART)


def ensure_batch_table(spark: SparkSession, name: str, columns: str) -> None:
    """Create table ``database.table`` with ``columns``, kept in one partition per batch, unless it exists.

    A session whose catalog has not seen the table finds the batches stored before.
    """
    database, table = name.split(".", 1)
    folder = f"{ensure_database(spark, database)}/{table}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE `{database}`.`{table}` ({columns}, batch_id bigint) "
                  f"USING parquet PARTITIONED BY (batch_id) LOCATION '{folder}'")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)  # must exist to be searched
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
        spark.catalog.recoverPartitions(name)


def store_batch(df: DataFrame, name: str, batch_id: int) -> None:
    """Add ``df`` to a batch table; storing the same batch again replaces it."""
    database, table = name.split(".", 1)
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE `{database}`.`{table}` PARTITION (batch_id = {int(batch_id)}) "
                        "SELECT * FROM {batch}", batch=df)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table back (a lazy scan)."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def list_tables(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Permanent tables of ``databases`` as (database, table_name); temporary views excluded."""
    rows = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if not t.isTemporary:
                rows.append((db.lower(), t.name.lower()))
    return spark.createDataFrame(rows, "database string, table_name string").orderBy("database", "table_name")


def table_shapes(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, row_count, column_count) for stored tables, one small aggregate each."""
    parts = []
    for n in names:
        t = read_table(spark, n)
        parts.append(t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(n).alias("table_name"), "row_count",
                              F.lit(len(t.columns)).cast("bigint").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
