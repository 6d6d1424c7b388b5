"""Streaming and sink jobs: ingest runs (with ledgers, caches, restarts, backfills),
routing, by-name appends, schema evolution, idempotent writes and stream scans.

Every run writes below a fresh folder under the session's checkpoint root and
returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from beaconflow.operators import offsets as off
from beaconflow.operators.clean import classify_lines, clean_lines, spec_uses_location
from beaconflow.operators.geo import prepare_lookup
from beaconflow.operators.parse import POSITION
from beaconflow.operators.records import materialize, strict_time, valid_id, with_payload_fields
from beaconflow.operators.specs import conflicting_changes, field_specs, spec_intervals, spec_snapshot
from beaconflow.plans.cleaning import clean_logs
from beaconflow.plans.common import DEFAULT_AS_OF, DEFAULT_KEY, DEFAULT_MAX_AGE_S, load_spec
from beaconflow.session import new_run_dir
from beaconflow.sinks import tables as sinks
from beaconflow.sources import config as job_cfg
from beaconflow.sources.log_stream import read_archive_stream, read_kafka_stream, read_log_table_stream, stage_archive
from beaconflow.sources.tables import LOG_COLUMNS, read_log_lines, read_table, spread, spread_lines
from beaconflow.sinks.tables import write_batch
from beaconflow.streaming.dedupe import unseen_records
from beaconflow.streaming.ingest import (
    IngestSink,
    SpecSource,
    current_cache,
    process_batch,
    start_ingest,
)
from beaconflow.streaming.sessions import current_sessions, merge_sessions

# The line formatters by the names that job configs use: functions of (spark, data_dir, key). One ships.
FORMATTERS = {name: clean_logs for name in job_cfg.KNOWN_FORMATTERS}


class JobRefused(RuntimeError):
    """The job's configuration does not allow it to start."""


def resolve_formatter(name: str | None) -> Callable[[SparkSession, str, str], DataFrame]:
    """The formatter registered under ``name``; an unknown or missing name refuses the job."""
    if name not in FORMATTERS:
        raise JobRefused(f"unknown line formatter {name!r}")
    return FORMATTERS[name]


def _spec_source(loader, **options) -> SpecSource:
    try:
        return SpecSource(loader, **options)
    except RuntimeError as exc:
        raise JobRefused(str(exc)) from exc


def prepare_job(spark: SparkSession, data_dir: str, key: str):
    """Load and check everything a job needs before it reads any data.

    Refuses unless exactly one job row exists, its formatter is known and the
    spec of ``key`` has no problem. Returns ``(job, spec_source, ranges)``.
    """
    job = job_cfg.load_job_config(read_table(spark, data_dir, "job_config"), key)
    resolve_formatter(job.formator)
    config = read_table(spark, data_dir, "field_config")

    def loader():
        # One pass over the configuration gives both the problem check and the snapshot.
        specs = spec_snapshot(field_specs(config, key))
        return specs.where("problem IS NULL").drop("problem"), specs.where("problem IS NOT NULL").isEmpty()

    specs = _spec_source(loader)
    ranges = None
    if spec_uses_location(specs.spec):
        ranges = prepare_lookup(read_table(spark, data_dir, "ip_ranges"), materialize=True)
    return job, specs, ranges


def _job_lines(spark, data_dir, job, live=False, starts=None) -> DataFrame:
    """The lines of the job's topics: from its brokers if ``live``, else replayed from the log table.

    ``starts`` holds the first position to read of each partition and whether it is left out altogether
    (``operators.offsets``). A live source is asked for these positions only; a replayed log is filtered.
    """
    if live:
        if not job.broker_list:
            raise JobRefused(f"job {job.streaming_key!r} names no brokers")
        positions = None if starts is None else off.positions(starts)
        return read_kafka_stream(spark, job.broker_list, job.topics, positions)
    lines = read_log_table_stream(spark, data_dir).where(F.col("topic").isin(*job.topics))
    return lines if starts is None else off.replay_from(lines, starts)


def _run(spark, lines, specs, ranges, sink, run_dir, trigger=None):
    specs.folder = f"{run_dir}/specs"
    q = start_ingest(lines, specs, ranges, sink, f"{run_dir}/checkpoint", trigger)
    q.awaitTermination()
    return q


def stream_ingest(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, run_dir: str | None = None,
                  trigger: dict | None = None, live: bool = False) -> DataFrame:
    """Stream the job's topics through the cleaning job into per-app tables and rejects.

    ``run_dir`` holds the tables and the stream's progress; a call with the folder of an earlier run
    reads only what came since. ``trigger`` goes to Spark: by default the job reads what is
    there and ends, with ``{"processingTime": "5 seconds"}`` it runs until it is stopped.
    With ``live`` it reads the brokers that the job's configuration names instead of the log table.
    """
    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = run_dir or new_run_dir(spark, "stream_ingest")
    lines = _job_lines(spark, data_dir, job, live)
    sink = IngestSink(out_dir=f"{run}/tables", db=job.table_name, live=live)
    _run(spark, lines, specs, ranges, sink, run, trigger)
    return sinks.table_counts(spark, sink.out_dir, sinks.listed_tables(spark, sink.out_dir))


def _ledger_sink(spark, data_dir, job, run, cache=False, live=False):
    commits = read_table(spark, data_dir, "offset_commits")
    return IngestSink(out_dir=f"{run}/tables", db=job.table_name, group=job.group_id,
                      ledger_dir=f"{run}/ledger",
                      base_commit_seq=off.next_commit_seq(commits, job.group_id) - 1,
                      cache_dir=f"{run}/cache" if cache else None, live=live)


def ingest_with_durable_offsets(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                                resume: int = 1) -> DataFrame:
    """The ingest job starting from the durable ledger (or the beginning), committing
    each batch's end offsets after its data writes."""
    sink = run_with_durable_offsets(spark, data_dir, key, resume)
    return sinks.table_counts(spark, sink.out_dir, list(sink.written))


def run_with_durable_offsets(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                             resume: int = 1, run_dir: str | None = None, trigger: dict | None = None,
                             live: bool = False) -> IngestSink:
    """Run the durable-offset ingest and return its sink (tables and ledger folders).

    With the ``run_dir`` of an earlier run, it goes on from there and appends to its ledger.
    """
    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = run_dir or new_run_dir(spark, "ingest_durable")
    starts = off.resume_starts(read_table(spark, data_dir, "offset_ledger"), job.group_id) if resume else None
    lines = _job_lines(spark, data_dir, job, live, starts)
    sink = _ledger_sink(spark, data_dir, job, run, live=live)
    _run(spark, lines, specs, ranges, sink, run, trigger)
    return sink


def ingest_with_cached_offsets(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                               as_of=DEFAULT_AS_OF, max_age_s: int = DEFAULT_MAX_AGE_S,
                               sync_every_s: float = 180.0) -> DataFrame:
    """The ingest job resuming from the fast cache (else the durable ledger), updating
    the cache after each batch and copying it onto the durable ledger periodically."""
    sink, _, _ = run_with_cached_offsets(spark, data_dir, key, as_of, max_age_s, sync_every_s)
    return sinks.table_counts(spark, sink.out_dir, list(sink.written))


def run_with_cached_offsets(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                            as_of=DEFAULT_AS_OF, max_age_s: int = DEFAULT_MAX_AGE_S,
                            sync_every_s: float = 180.0, run_dir: str | None = None,
                            trigger: dict | None = None, live: bool = False):
    """Run the cached-offset ingest; returns ``(sink, run_dir, durable_versions_dir)``.

    With the ``run_dir`` of an earlier run, it goes on from there and keeps its cache current.

    The cache's state is ``current_cache(sink.cache_dir, seed)``; every sync writes
    the whole durable ledger as a new version below ``durable_versions_dir``.
    """
    import time

    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = run_dir or new_run_dir(spark, "ingest_cached")
    cache_seed = read_table(spark, data_dir, "offset_cache")
    durable = read_table(spark, data_dir, "offset_ledger")
    starts = off.fallback_positions(cache_seed, durable, job.group_id, as_of, max_age_s)
    lines = _job_lines(spark, data_dir, job, live, starts)
    sink = _ledger_sink(spark, data_dir, job, run, cache=True, live=live)
    state = {"last_sync": time.monotonic()}

    def sync(_batch_id=None, force=False):
        if force or time.monotonic() - state["last_sync"] >= sync_every_s:
            now = spark.sql("select localtimestamp()").collect()[0][0]
            cache = current_cache(spark, sink.cache_dir, cache_seed)
            synced = off.sync_offsets(durable, cache, job.group_id, now, max_age_s)
            # Named by time, so that the versions of later runs follow those of earlier ones.
            synced.write.mode("errorifexists").parquet(f"{run}/durable/v={time.time_ns() // 1000}")
            state["last_sync"] = time.monotonic()

    sink.on_batch_done = sync
    _run(spark, lines, specs, ranges, sink, run, trigger)
    sync(force=True)
    return sink, run, f"{run}/durable"


def backfill_from_archive(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                          starts: DataFrame | None = None, t0=None, t1=None,
                          out_dir: str | None = None) -> DataFrame:
    """Batch re-run of the ingest job over archived lines from the given start offsets
    (by default the durable ledger of the job's group), optionally one arrival slice
    ``[t0, t1)``. Each slice is written as its own batch of the tables below
    ``out_dir`` (a fresh folder by default), so re-running a slice replaces it and
    runs over disjoint slices add up to one run over everything."""
    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = out_dir or new_run_dir(spark, "backfill")
    lines = read_table(spark, data_dir, "log_lines").select(*LOG_COLUMNS).where(F.col("topic").isin(*job.topics))
    if starts is None:
        starts = off.resume_starts(read_table(spark, data_dir, "offset_ledger"), job.group_id)
    lines = off.replay_from(lines, starts)
    if t0 is not None:
        lines = lines.where(F.col("arrival_ts") >= F.lit(t0))
    if t1 is not None:
        lines = lines.where(F.col("arrival_ts") < F.lit(t1))
    slice_id = int(_dt.datetime.combine(t0.date(), t0.time(), _dt.timezone.utc).timestamp()) if t0 else 0
    sink = IngestSink(out_dir=f"{run}/tables", db=job.table_name)
    process_batch(lines, slice_id, specs, ranges, sink)
    written = [n for n in sinks.listed_tables(spark, sink.out_dir)] if out_dir else list(sink.written)
    return sinks.table_counts(spark, sink.out_dir, written)


class _Stop(RuntimeError):
    pass


def _run_with_one_stop(spark, data_dir, key, purpose, slices, stop_after_batch, stop_before_commit):
    """Run the ingest job over an arrival-ordered archive, stop it once at
    ``stop_after_batch`` (after its data writes, before or after its offset
    commit), and restart it from its checkpoint. Returns ``(sink, run_dir)``."""
    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = new_run_dir(spark, purpose)
    archive = f"{run}/archive"
    files = stage_archive(read_log_lines(spark, data_dir).where(F.col("topic").isin(*job.topics)), archive, slices)
    sink = _ledger_sink(spark, data_dir, job, run)
    stop, state = _Stop(f"planned stop of {run} at batch {stop_after_batch}"), {"stopped": False}

    def stop_once(batch_id):
        if batch_id == stop_after_batch and not state["stopped"]:
            state["stopped"] = True
            raise stop

    if stop_before_commit:
        sink.after_data = stop_once
    else:
        sink.on_batch_done = stop_once
    for _ in range(2):
        lines = read_archive_stream(spark, archive, files_per_trigger=files)
        try:
            _run(spark, lines, specs, ranges, sink, run)
            break
        except StreamingQueryException as stopped:
            if str(stop) not in str(stopped):
                raise
    return sink, run


def restart_after_stop(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                       slices: int = 4, stop_after_batch: int = 1) -> DataFrame:
    """Run the ingest job, stop it right after a batch's writes (before Spark records
    the batch as done), restart it from its checkpoint, and report the final tables."""
    sink, _ = _run_with_one_stop(spark, data_dir, key, "restart", slices, stop_after_batch, False)
    return sinks.table_counts(spark, sink.out_dir, list(sink.written))


LEDGER_TABLE = "offset_ledger"


def exactly_once_relational_sink(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                                 slices: int = 4, stop_after_batch: int = 1) -> DataFrame:
    """App tables and the offset ledger delivered together, exactly once, across a crash.

    The job is stopped between a batch's data writes and its ledger commit, then
    restarted. Data and ledger rows are both keyed by batch and overwritten when a
    batch replays, so each record lands once in the tables and each batch commits
    once. Returns the tables' row counts and the ledger's row count.
    """
    sink, _ = _run_with_one_stop(spark, data_dir, key, "exactly_once", slices, stop_after_batch, True)
    counts = sinks.table_counts(spark, sink.out_dir, list(sink.written))
    ledger = spark.read.parquet(sink.ledger_dir).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(f"{sink.db}.{LEDGER_TABLE}").alias("table_name"), "rows")
    return counts.unionByName(ledger)


def route_by_appkey(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                    template: str = sinks.DEFAULT_TEMPLATE) -> DataFrame:
    """Write the cleaned rows to one table per appkey with its configured columns."""
    job, specs, ranges = prepare_job(spark, data_dir, key)
    run = new_run_dir(spark, "route")
    lines = spread_lines(read_table(spark, data_dir, "log_lines").select(*LOG_COLUMNS))
    cleaned = clean_lines(classify_lines(lines, specs.spec), ranges).select(*POSITION, "appkey", "values").persist()
    try:
        written = sinks.route_by_appkey(cleaned, specs.spec, f"{run}/tables", job.table_name, 0, template)
    finally:
        cleaned.unpersist()
    counts = sinks.table_counts(spark, f"{run}/tables", [n for n, _ in written])
    cols = spark.createDataFrame([(n, c) for n, c in written], "table_name string, columns array<string>")
    return cols.join(counts, "table_name").select("table_name", "columns", "rows")


def jdbc_append(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, appkey: str = "playback",
                jdbc_url: str | None = None, jdbc_table: str | None = None) -> DataFrame:
    """Append one app's cleaned rows to an existing table by column name.

    With ``jdbc_url`` and ``jdbc_table`` the rows go to that relational table
    (Spark's JDBC writer inserts by column name). Otherwise a Parquet table below
    the run folder stands in: it is created with the app's columns in another
    order plus one extra column, seeded with one earlier row, then appended to.
    """
    job, specs, ranges = prepare_job(spark, data_dir, key)
    spec_row = specs.spec.where(F.col("appkey") == appkey).collect()
    if not spec_row:
        raise JobRefused(f"appkey {appkey!r} has no spec under {key!r}")
    names = [f["field"] for f in spec_row[0]["fields"]]
    classified = classify_lines(read_log_lines(spark, data_dir), specs.spec)
    rows = sinks.app_rows(clean_lines(classified, ranges), appkey, names)
    table = sinks.table_name(job.table_name, appkey)
    if jdbc_url and jdbc_table:
        target_cols = spark.read.jdbc(jdbc_url, jdbc_table).columns
        sinks.append_by_name(rows, target_cols, sinks.jdbc_writer(jdbc_url, jdbc_table))
    else:
        path = f"{new_run_dir(spark, 'append')}/{table}"
        target_cols = ["loaded_note"] + list(reversed(rows.columns))
        seed = spark.createDataFrame([tuple(["earlier row"] + ["-"] * len(names))],
                                     ", ".join(f"`{c}` string" for c in target_cols))
        seed.write.parquet(path)
        sinks.append_by_name(rows, target_cols, lambda d: d.write.mode("append").parquet(path))
    return rows.select(F.lit(table).alias("table_name"),
                       F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                         F.array(*[F.col(n) for n in rows.columns])).alias("row"))


def evolve_schema(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                  existing: dict[str, list[str]] | None = None, tables_dir: str | None = None,
                  catalog: bool = False) -> DataFrame:
    """Give each app table the spec fields it lacks as nullable text columns, and return these.

    ``existing`` maps table name to its current columns (missing: a new table). The tables lie
    below ``tables_dir``, by default a fresh folder. With ``catalog`` they are tables of the session's catalog
    instead, in the job's database, which must exist: their columns are read there, and ``ALTER TABLE`` adds the new ones.
    Catalogs ignore case, so of apps whose names differ only in case, those with capitals get a number behind the table's name.
    """
    job = job_cfg.load_job_config(read_table(spark, data_dir, "job_config"), key)
    wanted: dict[str, list[str]] = {}
    for row in load_spec(spark, data_dir, key).collect():  # configuration: one row per app
        wanted[sinks.table_name(job.table_name, row["appkey"])] = [f["field"] for f in row["fields"]]
    existing, tables_dir = existing or {}, tables_dir or (None if catalog else new_run_dir(spark, "columns"))
    added, tables = [], sorted(wanted, key=lambda name: (name != name.lower(), name))
    for table, stored in zip(tables, sinks.stored_names(tables)):
        fields = wanted[table]
        if catalog:
            new = sinks.alter_catalog_table(spark, stored, fields)
        else:
            have = existing.get(table, [])
            new = [field for field, _ in sinks.missing_columns(fields, have)]
            if new:
                sinks.add_missing_columns(spark, sinks.table_dir(tables_dir, table), have + new)
        added += [(table, field, fields.index(field)) for field in new]
    return spark.createDataFrame(added, "table_name string, column_name string, position int")


def idempotent_batch_write(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                           retry_batch=None) -> DataFrame:
    """Cleaned rows written in arrival-hour batches, one batch written twice; the target
    holds every row once, tagged with its batch."""
    from beaconflow.plans.common import cleaned_lines

    run = new_run_dir(spark, "idempotent")
    path = f"{run}/target"
    rows = materialize(cleaned_lines(spark, data_dir, key).select(
        *POSITION, F.date_trunc("hour", "arrival_ts").cast("timestamp_ntz").alias("batch_id"), "appkey", "values"))
    keyed = rows.withColumn(sinks.BATCH_COLUMN, F.unix_seconds(F.col("batch_id").cast("timestamp")))
    writer = lambda d: (d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                        .partitionBy(sinks.BATCH_COLUMN).parquet(path))
    writer(keyed)
    if retry_batch is None:
        retry_batch = rows.agg(F.min("batch_id")).collect()[0][0]
    writer(keyed.where(F.col("batch_id") == F.lit(retry_batch)))
    return spark.read.parquet(path).select(*POSITION, "batch_id", "appkey", "values")


def _stream_to_table(spark, stream: DataFrame, run: str) -> DataFrame:
    out = f"{run}/out"
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(out)


def log_stream_scan(spark: SparkSession, data_dir: str, topics=None, key: str = DEFAULT_KEY,
                    starts: DataFrame | None = None) -> DataFrame:
    """The configured topics of the log replayed as a stream, from the start positions."""
    if topics is None:
        topics = job_cfg.load_job_config(read_table(spark, data_dir, "job_config"), key).topics
    lines = read_log_table_stream(spark, data_dir).where(F.col("topic").isin(*topics))
    if starts is not None:
        lines = off.replay_from(lines, starts)
    return _stream_to_table(spark, lines, new_run_dir(spark, "scan"))


def union_streams(spark: SparkSession, data_dir: str, topic_lists=(("devlog_main",), ("devlog_retry",)),
                  partitions: int | None = None) -> DataFrame:
    """Several line streams merged into one, keeping duplicates."""
    streams = [read_log_table_stream(spark, data_dir).where(F.col("topic").isin(*t)) for t in topic_lists]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    if partitions:
        merged = merged.repartition(partitions)
    return _stream_to_table(spark, merged, new_run_dir(spark, "union"))


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record position passed once as the log streams, however late it comes."""
    run = new_run_dir(spark, "dedupe")

    def handle(batch, batch_id):
        write_batch(unseen_records(batch, batch_id, f"{run}/seen"), f"{run}/out", batch_id)

    q = (read_log_table_stream(spark, data_dir).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out").select(*LOG_COLUMNS)


def _complete_to_table(spark, agg: DataFrame, run: str) -> DataFrame:
    out = f"{run}/out"

    def overwrite(df, _bid):
        df.write.mode("overwrite").parquet(out)

    q = (agg.writeStream.outputMode("complete").foreachBatch(overwrite)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_reject_rate(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Per topic and arrival hour, the share of lines rejected, kept current as the log streams."""
    spec = load_spec(spark, data_dir, key)
    c = classify_lines(read_log_table_stream(spark, data_dir), spec)
    agg = c.groupBy("topic", F.window("arrival_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"))
    res = _complete_to_table(spark, agg, new_run_dir(spark, "reject_rate"))
    return res.select("topic", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n_lines",
                      "n_rejected", (F.col("n_rejected") / F.col("n_lines")).alias("reject_rate"))


def stream_hourly_counts(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                         slices: int | None = None) -> DataFrame:
    """Per-app hourly record and device counts kept current as the log streams.

    Late records still update their (device) hour, and repeated deliveries count
    once: positions seen in earlier batches are left out. Each batch adds its new records and its
    new devices to the counts (``streaming.counts``); earlier ones aren't counted again. With ``slices`` the log is replayed as that many
    arrival-ordered micro-batches.
    """
    from beaconflow.operators.parse import with_time_parts
    from beaconflow.streaming.counts import current_counts, merge_hourly_batch

    spec = load_spec(spark, data_dir, key)
    run = new_run_dir(spark, "hourly")
    if slices:
        files = stage_archive(read_log_lines(spark, data_dir), f"{run}/archive", slices)
        source = read_archive_stream(spark, f"{run}/archive", files_per_trigger=files)
    else:
        source = read_log_table_stream(spark, data_dir)

    def handle(batch, batch_id):
        new = unseen_records(batch, batch_id, f"{run}/seen")
        acc = classify_lines(spread(new), spec).where(F.col("reason").isNull())
        acc = with_payload_fields(with_time_parts(acc), ["uuid"])
        merge_hourly_batch(acc.select("appkey", "dt", "hour", valid_id(F.col("uuid")).alias("uuid")),
                           batch_id, f"{run}/state")

    q = (source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_counts(spark, f"{run}/state")


def stream_device_sessions(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, gap_s: int = 1800,
                           slices: int | None = None) -> DataFrame:
    """Sessions of each device, kept current as the log streams; late records still change old ones.

    Repeated deliveries count once, also across batches. With ``slices`` the log is replayed as that many
    arrival-ordered micro-batches; the result is the same.
    """
    spec = load_spec(spark, data_dir, key)
    run = new_run_dir(spark, "sessions")
    if slices:
        files = stage_archive(read_log_lines(spark, data_dir), f"{run}/archive", slices)
        source = read_archive_stream(spark, f"{run}/archive", files_per_trigger=files)
    else:
        source = read_log_table_stream(spark, data_dir)

    def handle(batch, batch_id):
        new = unseen_records(batch, batch_id, f"{run}/seen")
        accepted = classify_lines(spread(new), spec).where(F.col("reason").isNull())
        records = with_payload_fields(accepted, ["uuid"]).select(
            valid_id(F.col("uuid")).alias("uuid"), strict_time(F.col("itime")).alias("ts"), "appkey")
        merge_sessions(records.where("uuid IS NOT NULL AND ts IS NOT NULL"), batch_id, f"{run}/sessions", gap_s)

    q = (source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_sessions(spark, f"{run}/sessions")


# Spec refreshes happen at this instant plus multiples of the refresh interval.
REFRESH_EPOCH = _dt.datetime(2026, 11, 2, 0, 0)


def _versioned(spark, data_dir, key, interval_s):
    """Specs for a stream whose configuration is edited while it runs, read anew for every batch.

    Edits that disagree at the same instant refuse the start; later on, the last good specs stay.
    """
    def loader():
        changes = read_table(spark, data_dir, "field_changes").where(F.col("streaming_key") == key)
        config = read_table(spark, data_dir, "field_config")
        agree = conflicting_changes(changes, _dt.datetime.max).isEmpty()
        return spec_snapshot(spec_intervals(config, changes, key, REFRESH_EPOCH, interval_s)), agree

    return _spec_source(loader, interval_s=0)


def reload_specs(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY, interval_s: int = 180) -> DataFrame:
    """The streaming cleaning job with field-config edits taking effect at each refresh.

    Each record uses the spec in force at the last refresh at or before its
    arrival; a refresh whose spec has problems keeps the previous valid one.
    Returns the accepted rows written by the stream.
    """
    specs = _versioned(spark, data_dir, key, interval_s)
    job = job_cfg.load_job_config(read_table(spark, data_dir, "job_config"), key)
    ranges = read_table(spark, data_dir, "ip_ranges")
    run = new_run_dir(spark, "reload")
    out = f"{run}/rows"
    columns: dict[str, list[str]] = {}

    def handle(batch, batch_id):
        classified = classify_lines(spread_lines(batch), specs.for_batch(batch_id)).persist()
        try:
            rows = clean_lines(classified, ranges, POSITION).select(
                *POSITION, "appkey", "spec_version", "names", "values").persist()
            try:
                sinks.write_batch(rows.drop("spec_version"), out, batch_id)
                # New appkeys get new tables; existing tables gain the new fields.
                sinks.write_apps_by_name(rows, f"{run}/tables", job.table_name, batch_id, columns)
            finally:
                rows.unpersist()
            rej = classified.where(F.col("reason").isNotNull()).select(*POSITION, "appkey", "reason")
            sinks.write_batch(rej, f"{run}/rejects", batch_id)
        finally:
            classified.unpersist()

    q = (read_log_table_stream(spark, data_dir).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out).select(*POSITION, "appkey", "names", "values")


def stream_with_schema_evolution(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                                 interval_s: int = 180) -> DataFrame:
    """Stream cleaned rows under reloading specs into per-app tables whose columns grow.

    Each app table's columns are every field of the spec versions its rows used, in
    order of first appearance and then by turn; columns are never dropped. Each
    batch writes one file set per app with all columns known so far, taking every
    value by name from the row's own spec, so columns outside a row's spec are
    null and older files read null in newer columns (schemas merge on read).
    Returns the non-null count of every column of every table.
    """
    specs = _versioned(spark, data_dir, key, interval_s)
    job = job_cfg.load_job_config(read_table(spark, data_dir, "job_config"), key)
    ranges = read_table(spark, data_dir, "ip_ranges")
    run = new_run_dir(spark, "evolve")
    columns: dict[str, list[str]] = {}

    def handle(batch, batch_id):
        classified = classify_lines(spread_lines(batch), specs.for_batch(batch_id))
        cleaned = clean_lines(classified, ranges, POSITION).select("appkey", "spec_version", "names", "values").persist()
        try:
            sinks.write_apps_by_name(cleaned, f"{run}/tables", job.table_name, batch_id, columns)
        finally:
            cleaned.unpersist()

    q = (read_log_table_stream(spark, data_dir).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    frames = []
    for table, cols in sorted(columns.items()):
        df = sinks.read_table_dir(spark, sinks.table_dir(f"{run}/tables", table))
        frames.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{stored}`").isNotNull().cast("int").alias("v"))
            for c, stored in zip(cols, sinks.stored_names(cols))])).alias("c")).groupBy("c.column_name").agg(F.sum("c.v").cast("bigint").alias("non_null"))
            .select(F.lit(table).alias("table_name"), "column_name", "non_null"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
