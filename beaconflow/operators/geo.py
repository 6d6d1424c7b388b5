"""IP range table: validation, disjoint lookup segments, the range join and overlap reports.

The range table may be unsorted, repeat rows, and hold overlapping ranges. A
lookup must never multiply lines, and an address covered by two or more
distinct ranges is ambiguous. Both needs are met by cutting the ranges into
disjoint *segments*, each carrying how many distinct ranges cover it.

Segments are built per address bucket (the top bits of the address) with a
sweep: every range adds +1 at its (clipped) start and -1 after its end, and a
running sum over the bucket's points gives the coverage of each segment. The
running sums of the signed bounds identify the single covering range when the
coverage is one. The event side then joins on ``bucket`` (an equi-key, so the
join is a hash join, never a nested loop) plus the segment bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconflow.operators.records import materialize
from beaconflow.operators.sizing import broadcast_if_bounded, can_broadcast

LABELS = ["country", "province", "city", "isp"]
RANGE_COLUMNS = LABELS + ["ip_start", "ip_end"]
MAX_IPV4 = 4294967295
DEFAULT_BUCKET_BITS = 16


def malformed_condition() -> F.Column:
    s, e = F.col("ip_start"), F.col("ip_end")
    return s.isNull() | e.isNull() | (s < 0) | (e > MAX_IPV4) | (s > e)


def well_formed_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Distinct well-formed ranges; null labels become '-'."""
    return (ip_ranges.select(*RANGE_COLUMNS).where(~malformed_condition())
            .select(*[F.coalesce(F.col(c), F.lit("-")).alias(c) for c in LABELS],
                    "ip_start", "ip_end")
            .distinct())


def _clipped_by_bucket(ranges: DataFrame, bits: int) -> DataFrame:
    """One row per (range, bucket it touches), with the range clipped to the bucket."""
    bucket = F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits)))
    exploded = ranges.select("*", bucket.alias("bucket"))
    lo = F.greatest(F.col("ip_start"), F.shiftleft(F.col("bucket"), bits))
    hi = F.least(F.col("ip_end"), F.shiftleft(F.col("bucket") + 1, bits) - 1)
    return exploded.withColumns({"lo": lo, "hi": hi})


def range_segments(ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Disjoint covered segments: ``bucket, seg_start, seg_end, coverage, act_start, act_end``.

    ``ranges`` must be distinct and well formed. ``act_start``/``act_end`` are the
    bounds of the only covering range when ``coverage`` is 1 (two distinct ranges
    with equal bounds always cover together, so the bounds identify the range).
    """
    clipped = _clipped_by_bucket(ranges, bits)
    opens = clipped.select("bucket", F.col("lo").alias("point"), F.lit(1).alias("dc"),
                           F.col("ip_start").alias("ds"), F.col("ip_end").alias("de"))
    closes = clipped.select("bucket", (F.col("hi") + 1).alias("point"), F.lit(-1).alias("dc"),
                            (-F.col("ip_start")).alias("ds"), (-F.col("ip_end")).alias("de"))
    # One hash partitioning on the bucket serves both the per-point sum and the
    # per-bucket window, so the sweep costs a single shuffle.
    points = (opens.unionByName(closes).repartition("bucket").groupBy("bucket", "point")
              .agg(F.sum("dc").alias("dc"), F.sum("ds").alias("ds"), F.sum("de").alias("de")))
    w = Window.partitionBy("bucket").orderBy("point")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = points.select(
        "bucket",
        F.col("point").alias("seg_start"),
        (F.lead("point").over(w) - 1).alias("seg_end"),
        F.sum("dc").over(running).alias("coverage"),
        F.sum("ds").over(running).alias("act_start"),
        F.sum("de").over(running).alias("act_end"),
    )
    return swept.where(F.col("coverage") >= 1)


# Bytes of a lookup row besides its labels: keys, bounds, lengths and the hash table's own.
ROW_BYTES = 160


def lookup_size_bound(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS) -> int:
    """An upper bound on the bytes of ``geo_lookup`` (and of the distinct ranges).

    Every well-formed range contributes one clipped piece per bucket it spans,
    each piece adds at most two sweep points, and segments are at most points. No row has longer
    labels than the longest of each column. One aggregate over the range table computes it.
    """
    pieces, labels = (ip_ranges.where(~malformed_condition())
                      .agg(F.sum(F.shiftright("ip_end", bits) - F.shiftright("ip_start", bits) + 1),
                           sum((F.coalesce(F.max(F.octet_length(c)), F.lit(0)) for c in LABELS), F.lit(0)))
                      .collect()[0])
    return 2 * int(pieces or 0) * (ROW_BYTES + labels)


def geo_lookup(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS,
               bound: int | None = None) -> DataFrame:
    """Segments with their labels: ``bucket, seg_start, seg_end, coverage`` + four labels.

    Labels are '-' where the segment is ambiguous (coverage above one). When a
    bound is given (``lookup_size_bound``), sides under the broadcast limit
    are broadcast; otherwise the joins are left to the planner.
    """
    ranges = well_formed_ranges(ip_ranges)
    segs = range_segments(ranges, bits)
    labels = ranges.withColumnsRenamed({"ip_start": "act_start", "ip_end": "act_end"})
    if bound is not None:
        labels = broadcast_if_bounded(labels, bound)
    labelled = segs.join(labels, ["act_start", "act_end"], "left")
    single = F.col("coverage") == 1
    return labelled.select(
        "bucket", "seg_start", "seg_end", "coverage",
        *[F.when(single, F.coalesce(F.col(c), F.lit("-"))).otherwise(F.lit("-")).alias(c)
          for c in LABELS])


@dataclass(frozen=True)
class GeoLookup:
    """A prepared range lookup: disjoint labelled segments and a bound on their bytes."""

    segments: DataFrame
    bound: int


def prepare_lookup(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS,
                   materialize: bool = False) -> GeoLookup:
    """Build the lookup once; with ``materialize`` it is written to the checkpoint
    folder, so a long-running job reuses it for every batch instead of re-deriving it."""
    bound = lookup_size_bound(ip_ranges, bits)
    segments = geo_lookup(ip_ranges, bits, bound)
    if materialize:
        from beaconflow.operators.records import materialize as write_out

        segments = write_out(segments)
    return GeoLookup(segments, bound)


def enrich_geo(events: DataFrame, ip_ranges, ip_col: str = "ip_num",
               bits: int = DEFAULT_BUCKET_BITS, keep_coverage: bool = False,
               spread_by: list[str] | None = None) -> DataFrame:
    """Left range join of ``events`` to the range table on ``start <= ip <= end``.

    ``ip_ranges`` is the raw range table or a ``GeoLookup`` prepared from it.

    The ranges become disjoint lookup segments, so each event matches at most one
    and the row count never changes. Unmatched or ambiguous events get '-' for
    the four labels. The lookup is broadcast when its proven size bound allows;
    beyond it the join shuffles on the bucket key, and adaptive execution splits
    the partition of a hot address.

    Streams run without adaptive execution. There, ``spread_by`` names columns that tell events apart, by
    which those of a hot address are dealt out (``_enrich_in_shares``).
    """
    prepared = ip_ranges if isinstance(ip_ranges, GeoLookup) else prepare_lookup(ip_ranges, bits)
    if spread_by and not can_broadcast(prepared.bound):
        return _enrich_in_shares(events, prepared, ip_col, bits, keep_coverage, spread_by)
    lookup, bound = prepared.segments, prepared.bound
    ev = events.withColumn("__bucket", F.shiftright(F.col(ip_col), bits))
    lk = broadcast_if_bounded(lookup.withColumnRenamed("bucket", "__bucket")
                              .withColumnsRenamed({c: f"__{c}" for c in LABELS}), bound)
    cond = ((ev["__bucket"] == lk["__bucket"])
            & (ev[ip_col] >= lk["seg_start"]) & (ev[ip_col] <= lk["seg_end"]))
    joined = ev.join(lk, cond, "left")
    labels = {c: F.coalesce(F.col(f"__{c}"), F.lit("-")) for c in LABELS}
    if keep_coverage:
        labels["geo_coverage"] = F.coalesce(F.col("coverage"), F.lit(0))
    out = joined.withColumns(labels)
    return out.drop(ev["__bucket"], lk["__bucket"], "seg_start", "seg_end", "coverage",
                    *[f"__{c}" for c in LABELS])


def _enrich_in_shares(events: DataFrame, lookup: GeoLookup, ip_col: str, bits: int, keep_coverage: bool,
                      spread_by: list[str]) -> DataFrame:
    """``enrich_geo`` by shuffle with tasks of even size, however many events one address has.

    The events are cut into at least as many shares as they have partitions. Only the distinct addresses of
    each share go through the range join; the events then meet their labels by share and address. Events
    are read twice, so they should be persisted.
    """
    # Spark would shuffle the events again if they had fewer partitions than its shuffles.
    n = max(events.rdd.getNumPartitions(), int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = ["__share", ip_col]
    shared = events.withColumn("__share", F.pmod(F.xxhash64(*spread_by), F.lit(n)))
    found = enrich_geo(shared.select(*key).distinct(), lookup, ip_col, bits, keep_coverage)
    joined = shared.repartition(n, *key).join(found.repartition(n, *key), key, "left")
    added = [F.coalesce(F.col(c), F.lit("-")).alias(c) for c in LABELS]  # events without an address find no row
    if keep_coverage:
        added.append(F.coalesce("geo_coverage", F.lit(0)).alias("geo_coverage"))
    return joined.select(*events.columns, *added)


def ambiguous_members(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Each range that covers an ambiguous segment, with that segment's id.

    Ambiguous segments are few, so the join on ``bucket`` stays small: only
    ranges in buckets holding an ambiguous segment are compared with it.
    """
    ranges = well_formed_ranges(ip_ranges)
    amb = (range_segments(ranges, bits).where(F.col("coverage") >= 2)
           .select("bucket", "seg_start", "seg_end"))
    clipped = _clipped_by_bucket(ranges, bits)
    cond = ((clipped["bucket"] == amb["bucket"]) & (clipped["lo"] <= amb["seg_start"])
            & (clipped["hi"] >= amb["seg_end"]))
    return clipped.join(amb, cond, "inner").select(
        amb["bucket"], "seg_start", *RANGE_COLUMNS)


def scan_ranges(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Validated range table with an ``overlaps`` flag and a malformed-count row."""
    ranges = well_formed_ranges(ip_ranges)
    overlapping = ambiguous_members(ip_ranges, bits).select(*RANGE_COLUMNS).distinct()
    flagged = (ranges.join(overlapping.withColumn("overlaps", F.lit(True)), RANGE_COLUMNS, "left")
               .select(*RANGE_COLUMNS, F.coalesce("overlaps", F.lit(False)).alias("overlaps"),
                       F.lit(None).cast("bigint").alias("n_malformed")))
    bad = ip_ranges.where(malformed_condition()).agg(F.count(F.lit(1)).alias("n_malformed"))
    summary = bad.select(
        F.lit("#malformed").alias("country"),
        *[F.lit(None).cast("string").alias(c) for c in LABELS[1:]],
        F.lit(None).cast("bigint").alias("ip_start"), F.lit(None).cast("bigint").alias("ip_end"),
        F.lit(None).cast("boolean").alias("overlaps"), "n_malformed")
    return flagged.unionByName(summary)


def overlap_pairs(ip_ranges: DataFrame, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Unordered pairs of distinct ranges sharing addresses, with the shared span.

    What two ranges share starts where the later one does. So each pair is built once, in the
    segment with which one of them starts, however many segments they share.
    """
    members = materialize(ambiguous_members(ip_ranges, bits))
    later = members.where("seg_start = ip_start").select("bucket", "seg_start", F.struct("ip_start", "ip_end", *LABELS).alias("x"))
    other = members.select("bucket", "seg_start", F.struct("ip_start", "ip_end", *LABELS).alias("y"))
    # Of two ranges that start together, only one counts as the later one.
    pairs = later.join(other, ["bucket", "seg_start"]).where("y < x").select(F.col("y").alias("a"), F.col("x").alias("b"))
    return pairs.select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("ip_start", "ip_end", "city")],
        F.col("b.ip_start").alias("overlap_start"), F.least("a.ip_end", "b.ip_end").alias("overlap_end"))
