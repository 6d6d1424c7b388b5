"""The cleaning job as a Structured Streaming query.

Each micro-batch, inside ``foreachBatch``:

1. takes the spec snapshot in force (refreshed on an interval, last good kept);
2. classifies and cleans the batch once and persists the result;
3. writes each present appkey's rows and the rejects, each as this batch's
   partition of its table (a replayed batch overwrites itself);
4. only then records the batch's end offsets (ledger and/or fast cache).

Spark's checkpoint decides where a restarted query resumes; the ledger is kept
for audit, replay and seeding a new checkpoint.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.operators import offsets as off
from beaconflow.operators.clean import classify_lines, clean_lines
from beaconflow.operators.parse import POSITION
from beaconflow.operators.specs import spec_snapshot
from beaconflow.sources.tables import spread, spread_lines
from beaconflow.sinks.tables import (
    DEFAULT_TEMPLATE,
    REJECTS_TABLE,
    clear_batch,
    has_table,
    is_complete,
    route_by_appkey,
    write_batch,
)

REFRESH_SECONDS = 180
# Spec snapshots kept in memory for batches that Spark repeats; with a folder, all are on disk.
KEPT_SNAPSHOTS = 8
log = logging.getLogger(__name__)


class SpecSource:
    """Hands out the spec snapshot for each batch; reloads after ``interval_s``.

    ``loader`` returns ``(spec, ok)``. A failed or invalid reload keeps the last
    good snapshot, which is swapped whole, never field by field. With a ``folder`` the
    snapshot of every batch is saved there, so that a batch which a restarted job
    repeats keeps its spec.
    """

    folder: str | None = None

    def __init__(self, loader: Callable[[], tuple[DataFrame, bool]], interval_s: float = REFRESH_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self.loader, self.interval_s, self.clock = loader, interval_s, clock
        spec, ok = loader()
        if not ok:
            raise RuntimeError("the field spec has problems; the job refuses to start")
        self.spec, self.loaded_at = spec, clock()
        self.by_batch: dict[int, DataFrame] = {}

    def for_batch(self, batch_id: int) -> DataFrame:
        if batch_id in self.by_batch:
            return self.by_batch[batch_id]
        saved = f"{self.folder}/{batch_id}"
        if self.folder and is_complete(self.spec.sparkSession, saved):
            self.by_batch[batch_id] = spec_snapshot(self.spec.sparkSession.read.parquet(saved))
            return self.by_batch[batch_id]
        if self.clock() - self.loaded_at >= self.interval_s:
            try:
                spec, ok = self.loader()
                if ok:
                    self.spec = spec
                else:
                    log.warning("The reloaded field spec has problems; the last good one stays in force")
            except Exception:
                log.exception("Reloading the field spec failed; the last good one stays in force")
            self.loaded_at = self.clock()
        if self.folder:
            self.spec.coalesce(1).write.mode("overwrite").parquet(saved)
        self.by_batch[batch_id] = self.spec
        for old in sorted(self.by_batch)[:-KEPT_SNAPSHOTS]:
            del self.by_batch[old]
        return self.spec


@dataclass
class IngestSink:
    """Where one run writes: app tables and rejects below ``out_dir``, offsets alongside.

    ``live`` says that the lines come from a bus, where no batch is read twice to measure it.
    """

    out_dir: str
    db: str
    template: str = DEFAULT_TEMPLATE
    group: str | None = None
    ledger_dir: str | None = None
    base_commit_seq: int = 0
    cache_dir: str | None = None
    live: bool = False
    after_data: Callable[[int], None] | None = None
    on_batch_done: Callable[[int], None] | None = None
    written: set = field(default_factory=set)


def process_batch(batch: DataFrame, batch_id: int, specs: SpecSource, ranges: DataFrame | None,
                  sink: IngestSink) -> None:
    """Clean one batch and write it; offsets are recorded after the data writes."""
    spark = batch.sparkSession
    spec = specs.for_batch(batch_id)
    classified = classify_lines(spread(batch) if sink.live else spread_lines(batch), spec).persist()
    try:
        rejects = classified.where(F.col("reason").isNotNull()).select(
            *POSITION, "arrival_ts", "line", "reason")
        rejects_name = REJECTS_TABLE.format(db=sink.db)
        write_batch(rejects, f"{sink.out_dir}/{rejects_name}", batch_id)
        sink.written.add(rejects_name)
        cleaned = clean_lines(classified, ranges, POSITION).select(*POSITION, "appkey", "values").persist()
        try:
            apps = {name for name, _ in route_by_appkey(cleaned, spec, sink.out_dir, sink.db, batch_id, sink.template)}
            sink.written |= apps
            clear_batch(spark, sink.out_dir, batch_id, apps | {rejects_name})
        finally:
            cleaned.unpersist()
        if sink.after_data:
            sink.after_data(batch_id)
        if sink.group and (sink.ledger_dir or sink.cache_dir):
            ranges_df = off.offset_ranges(classified)  # every row of the batch, without reading it again
            if sink.ledger_dir:
                rows = off.commit_rows(ranges_df, sink.group, sink.base_commit_seq + batch_id + 1,
                                       spark.sql("select localtimestamp()").collect()[0][0])
                write_batch(rows, sink.ledger_dir, batch_id)
            if sink.cache_dir:
                write_cache(spark, ranges_df, sink.group, sink.cache_dir, batch_id)
    finally:
        classified.unpersist()
    if sink.on_batch_done:
        sink.on_batch_done(batch_id)


def write_cache(spark: SparkSession, ranges_df: DataFrame, group: str, cache_dir: str, batch_id: int) -> None:
    """Set the fast-cache entry of every partition read to one past its largest offset.

    Each batch's entries are written as that batch's partition of the cache; the
    cache's current state is the latest entry per partition (``current_cache``).
    """
    now = spark.sql("select localtimestamp()").collect()[0][0]
    rows = ranges_df.select(F.lit(group).alias("group_name"), F.col("topic").alias("topic_name"),
                            F.col("partition").alias("partition_num"), F.col("until_offset").alias("offset"),
                            F.lit(now).cast("timestamp_ntz").alias("updated_at"))
    write_batch(rows, cache_dir, batch_id)


def current_cache(spark: SparkSession, cache_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """The fast cache as it stands: the latest entry per (group, topic, partition)."""
    parts = []
    if seed is not None:
        parts.append(seed.select(*off.LEDGER_KEY, "offset", "updated_at", F.lit(-1).alias("_batch")))
    if has_table(spark, cache_dir):
        parts.append(spark.read.parquet(cache_dir).select(*off.LEDGER_KEY, "offset", "updated_at", "_batch"))
    if not parts:
        return spark.createDataFrame([], "group_name string, topic_name string, partition_num int, "
                                         "offset bigint, updated_at timestamp_ntz")
    allrows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = allrows.groupBy(*off.LEDGER_KEY).agg(F.max(F.struct("_batch", "updated_at", "offset")).alias("m"))
    return latest.select(*off.LEDGER_KEY, F.col("m.offset").alias("offset"), F.col("m.updated_at").alias("updated_at"))


def start_ingest(lines: DataFrame, specs: SpecSource, ranges: DataFrame | None, sink: IngestSink,
                 checkpoint_dir: str, trigger: dict | None = None):
    """Start the streaming cleaning job over ``lines`` (a streaming DataFrame)."""
    trigger = trigger or {"availableNow": True}
    return (lines.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, specs, ranges, sink))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())
