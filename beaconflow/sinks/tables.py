"""Table writers for cleaned rows.

Every write here is keyed by a batch id and overwrites only that batch's
partition, so a retried or replayed batch replaces its earlier rows instead of
adding them twice.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
DEFAULT_TEMPLATE = "{db}.{appkey}_stat"
STREAMING_TEMPLATE = "{db}.streaming_{appkey}_stat"
REJECTS_TABLE = "{db}.rejects"


def table_name(db: str, appkey: str, template: str = DEFAULT_TEMPLATE) -> str:
    return template.format(db=db, appkey=appkey)


def write_batch(df: DataFrame, path: str, batch_id) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing that batch only.

    A batch without rows replaces its earlier rows too.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def table_dir(out_dir: str, name: str) -> str:
    """The folder of table ``name``; appkeys may hold characters that paths give a meaning."""
    return f"{out_dir}/{quote(name, safe='')}"


def stored_names(names: list[str]) -> list[str]:
    """Column names under which a table keeps the fields ``names``.

    Field names are case-sensitive, columns mostly aren't. A name that an earlier one takes
    up to its case gets a number behind it.
    """
    taken, stored = {BATCH_COLUMN}, []
    for name in names:
        column, n = name, 1
        while column.lower() in taken:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        stored.append(column)
    return stored


def clear_batch(spark: SparkSession, out_dir: str, batch_id, written: set[str]) -> None:
    """Empty batch ``batch_id`` in all tables below ``out_dir`` but those just ``written``.

    A batch that is written again under another spec may have no rows left for some tables.
    """
    for name in set(listed_tables(spark, out_dir)) - written:
        old = f"{table_dir(out_dir, name)}/{BATCH_COLUMN}={batch_id}"
        if has_table(spark, old):
            write_batch(spark.createDataFrame([], spark.read.parquet(old).schema), table_dir(out_dir, name), batch_id)


def app_rows(cleaned: DataFrame, appkey: str, names: list[str]) -> DataFrame:
    """One app's cleaned rows as a table with its own columns (``stored_names``), in turn order."""
    return cleaned.where(F.col("appkey") == appkey).select(
        *[F.col("values")[i].alias(n) for i, n in enumerate(stored_names(names))])


def route_by_appkey(cleaned: DataFrame, spec: DataFrame, out_dir: str, db: str, batch_id,
                    template: str = DEFAULT_TEMPLATE, max_parallel: int = 8) -> list[tuple[str, list[str]]]:
    """Write each appkey present in ``cleaned`` to its own table below ``out_dir``.

    ``cleaned`` should be persisted by the caller: it is filtered once per appkey.
    Only appkeys with rows are written. The per-app writes are independent Spark
    jobs and run concurrently (``max_parallel`` at a time), so many small apps do
    not serialise behind one another. Returns ``(table_name, columns)`` written.
    """
    from concurrent.futures import ThreadPoolExecutor

    present = {r[0] for r in cleaned.select("appkey").distinct().collect()}
    todo = []
    for row in spec.collect():
        if row["appkey"] in present:
            names = [f["field"] for f in row["fields"]]
            todo.append((table_name(db, row["appkey"], template), row["appkey"], names))

    def write(item):
        name, appkey, names = item
        write_batch(app_rows(cleaned, appkey, names), table_dir(out_dir, name), batch_id)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(todo)))) as pool:
        list(pool.map(write, todo))
    return [(name, names) for name, _, names in todo]


def write_apps_by_name(cleaned: DataFrame, out_dir: str, db: str, batch_id, columns: dict[str, list[str]],
                       template: str = DEFAULT_TEMPLATE, max_parallel: int = 8) -> list[str]:
    """Write each appkey's rows of ``cleaned`` (``appkey, names, values``) to its table,
    taking values by name, for rows whose specs differ (reloaded specs).

    ``columns`` holds each table's columns so far and is extended in place: new
    names are appended in first-seen order (by ``spec_version`` when the rows
    carry it; each row's ``names`` keep turn order),
    none are dropped, and a row's fields outside its own spec are null. Returns
    the tables written.
    """
    from concurrent.futures import ThreadPoolExecutor

    order = F.col("spec_version") if "spec_version" in cleaned.columns else F.lit(0)
    seen = cleaned.select("appkey", "names", order.alias("__order")).distinct().collect()
    by_app: dict[str, list[list[str]]] = {}
    for r in sorted(seen, key=lambda r: (r["appkey"], r["__order"], r["names"])):
        by_app.setdefault(r["appkey"], []).append(list(r["names"]))
    writes = []
    for appkey, name_lists in sorted(by_app.items()):
        name = table_name(db, appkey, template)
        known = columns.setdefault(name, [])
        for names in name_lists:
            known.extend(n for n, _ in missing_columns(names, known))
        values = F.map_from_arrays("names", "values")
        rows = cleaned.where(F.col("appkey") == appkey).select(
            *[F.try_element_at(values, F.lit(c)).alias(stored) for c, stored in zip(known, stored_names(known))])
        writes.append((rows, table_dir(out_dir, name), name))
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        list(pool.map(lambda w: write_batch(w[0], w[1], batch_id), writes))
    return [w[2] for w in writes]


def read_table_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read a written table, merging the schemas of batches written under older specs."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether anything but markers was written to ``path``; a table of empty batches may have no files."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(s.getPath().getName()[0] != "_" or s.isDirectory() for s in fs.listStatus(folder))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def table_counts(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """``table_name, rows`` for tables written below ``out_dir``."""
    frames = [spark.read.parquet(table_dir(out_dir, n)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in sorted(set(names)) if has_table(spark, table_dir(out_dir, n))]
    if not frames:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_by_name(df: DataFrame, target_columns: list[str], writer) -> DataFrame:
    """Align ``df`` to an existing table's columns by name (absent ones NULL) and append.

    ``writer`` receives the aligned DataFrame: for example a JDBC append
    (``lambda d: d.write.jdbc(url, table, mode="append")``, which also inserts by
    column name) or a Parquet append. Batch columns the table lacks are an error.
    """
    extra = [c for c in df.columns if c not in target_columns]
    if extra:
        raise ValueError(f"columns {extra} are not in the target table")
    aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                          for c in target_columns])
    writer(aligned)
    return aligned


def jdbc_writer(url: str, table: str, batch_size: int = 1000, max_connections: int = 10,
                properties: dict | None = None):
    """A writer for ``append_by_name`` that appends over JDBC.

    Rows are inserted by column name in batches of ``batch_size``; at most
    ``max_connections`` partitions write at once (Spark's ``numPartitions``), each
    in its own transaction. A failed insert fails the write, and so the batch.
    """
    def write(df: DataFrame) -> None:
        (df.write.format("jdbc").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size).option("numPartitions", max_connections)
         .options(**(properties or {})).mode("append").save())

    return write


def missing_columns(spec_fields: list[str], existing: list[str]) -> list[tuple[str, int]]:
    """Spec fields a table lacks, with their spec position (exact, case-sensitive)."""
    have = set(existing)
    return [(f, i) for i, f in enumerate(spec_fields) if f not in have]


def add_missing_columns(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Give a Parquet table all of ``columns`` as nullable text, never dropping any.

    Batch -1 of the table has no rows, only the full column list; readers that
    merge schemas then see the new columns, and older rows read NULL there.
    """
    schema = ", ".join(f"`{c}` string" for c in stored_names(columns))
    write_batch(spark.createDataFrame([], schema), path, -1)


def listed_tables(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the tables written below ``out_dir`` (one folder each)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(unquote(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())


def quoted(*names: str) -> str:
    """An SQL identifier of one or more parts."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def add_columns_sql(table: str, columns: list[str]) -> str:
    """``ALTER TABLE`` text adding nullable text columns, for catalog or JDBC tables."""
    return f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{quoted(c)} STRING' for c in columns)})"


def alter_catalog_table(spark: SparkSession, name: str, fields: list[str]) -> list[str]:
    """Add the ``fields`` that catalog table ``name`` (``database.table``) lacks, and return them.

    Columns are never dropped or reordered, and rows written before read NULL in new ones. A table that doesn't
    exist is created with all fields.
    """
    table = quoted(*name.split(".", 1))
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{quoted(c)} STRING" for c in stored_names(fields))
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet")
        return fields
    have = spark.table(table).columns
    new = [field for field, _ in missing_columns(fields, have)]
    if new:
        spark.sql(add_columns_sql(table, stored_names(have + new)[len(have):]))
    return new
