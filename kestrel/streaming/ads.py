"""The ad-click stream job: ban filter, burst filter, daily counts, bans, regional totals.

Clicks are read as a stream in arrival order. Per micro-batch the job

1. re-reads the stored ban list and adds the bans it made in earlier batches,
2. runs the ban loop of ``kestrel.plans.ads.ban_feedback`` over the arrival
   batches (10-second intervals) inside the micro-batch, starting from the
   daily counts reached so far,
3. merges the absolute daily counts and regional totals of the keys it
   touched into keyed changelog tables, appends the batch's per-interval
   regional counts, and records new bans with the interval that banned them.

All writes go to the micro-batch's own ``batch_id`` partition and all reads
of earlier state exclude it, so replaying a batch (after a crash, even one
in the middle of its writes) leaves every table as it was. Offsets live in
the checkpoint, so a stopped job resumes with the next batch. Micro-batch
boundaries need not follow arrival intervals: the newest interval of each
micro-batch is held back and finished with the next one.

The changelog tables are merge-on-read: the current value of a key is its
row from the latest batch; ``compact`` writes a plain snapshot.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import join_on
from kestrel.plans import ads as A
from kestrel.session import cut_lineage, run_folder
from kestrel.sources.sinks import latest_per_key
from kestrel.sources.tables import read_table
from kestrel.streaming.replay import time_pieces
from kestrel.streaming.runner import StreamJob, run_batches, stream_table

DAILY_KEYS = ["day", "user_id", "ad_id"]
REGION_KEYS = ["day", "ad_id", "province", "city"]
# Stored schemas of the keyed tables, which are partitioned by batch and day.
TABLE_SCHEMAS = {
    "daily": "user_id bigint, ad_id bigint, n bigint, batch_id bigint, day string",
    "regional": "ad_id bigint, province string, city string, n bigint, batch_id bigint, day string",
}


def _plus_prior(delta: DataFrame, prior: DataFrame | None, keys: list[str]) -> DataFrame:
    """Absolute totals of the touched keys: earlier total plus this batch's count."""
    if prior is None:
        return delta
    p = prior.select(*keys, F.col("n").alias("__p"))
    return (join_on(delta, p, keys, "left", null_safe=True)
            .select(*keys, (F.col("n") + F.coalesce(F.col("__p"), F.lit(0))).cast("bigint").alias("n")))


class AdClickJob:
    """One ad-click stream job and its tables under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                 root: str | None = None, snapshot_every: int = 20):
        self.spark = spark
        self.folder = folder
        self.threshold = threshold
        self.snapshot_every = snapshot_every
        self.job = StreamJob(spark, "ad_click_stream", root)
        self.tail: StreamJob | None = None  # the held rows' effect, for the final tables

    # current values ---------------------------------------------------------
    def state(self, name: str, keys: list[str], before: int | None = None,
              days: list[str] | None = None) -> DataFrame | None:
        """Current values of a keyed changelog, optionally only for some days.

        The keyed tables are partitioned by day and snapshotted every
        ``snapshot_every`` batches, so a batch reads the newest snapshot and
        the later batches of the days it touches, however old the stream is.
        """
        if before is None:
            changes = self.final(name, TABLE_SCHEMAS.get(name))
            return None if changes is None else latest_per_key(changes.drop("inserted_at"), keys)
        where = None if days is None else F.col("day").isin(days)
        return self.job.state(name, keys, before, TABLE_SCHEMAS.get(name), where)

    def final(self, name: str, schema: str | None = None) -> DataFrame | None:
        """A table of the job together with the effect of the rows held at the end."""
        parts = [part for job in (self.job, self.tail) if job and (part := job.read(name, schema=schema)) is not None]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None

    def bans(self) -> DataFrame | None:
        return self.final("bans")

    # one micro-batch --------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch: complete arrival intervals now, the last one later.

        The newest arrival interval of the micro-batch may continue in the
        next one, so its rows are held in ``pending`` and processed with the
        next micro-batch (or by ``flush`` when a finite replay ends).
        """
        spark = batch.sparkSession
        rows = batch.select(*A.CLICK_COLUMNS)
        held = self.job.read_batch("pending", batch_id - 1)
        if held is not None:
            rows = rows.unionByName(held.select(*A.CLICK_COLUMNS))
        last = rows.agg(F.max(A.arrival_batch("arrived"))).first()[0]
        self.job.write(spark.createDataFrame([(int(batch_id),)], "epoch bigint"), "epochs", batch_id)
        if last is not None:
            # Compared as a plain time, which lets the scan skip what arrived earlier.
            begin = A.batch_start(F.lit(last).cast("bigint"))
            self.job.write(rows.where(F.col("arrived") >= begin), "pending", batch_id)
            self._process_rows(rows.where(F.col("arrived") < begin), batch_id, self.job)

    def flush(self) -> None:
        """Process the rows still held after the last micro-batch (end of a finite replay).

        Their effect goes to a folder of its own that only the final tables
        read. A stream that resumes later finds its own tables as the last
        micro-batch left them, and the held rows are still pending.
        """
        self.tail = None
        epochs = self.job.read("epochs")
        if epochs is None:
            return
        last = int(epochs.agg(F.max("batch_id")).first()[0])
        held = self.job.read_batch("pending", last)
        if held is None:
            return
        rows = held.select(*A.CLICK_COLUMNS)
        tail = StreamJob(self.spark, "ad_click_tail", f"{self.job.root}/tail-{uuid.uuid4().hex[:12]}")
        self._process_rows(rows, last + 1, tail)
        self.tail = tail

    def _process_rows(self, batch: DataFrame, batch_id: int, out_job: StreamJob) -> None:
        """Run the ban loop over complete intervals and write what it changes to ``out_job``.

        Earlier totals are cut from the tables they come from before anything
        is written, so no later step reads a table that this batch changes.
        """
        spark = batch.sparkSession
        kept: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        clicks = keep(batch.where(F.col("user_id").isNotNull()).select("arrived", *A.CLICK_FIELDS))
        banned = read_table(spark, self.folder, "ad_blacklist").select("user_id")
        earlier = self.job.state("bans", ["user_id"], batch_id)
        if earlier is not None:
            banned = banned.unionByName(earlier.select("user_id"))
        banned = cut_lineage(banned.distinct())
        days = [r.day for r in clicks.select("day").distinct().collect()]
        prior_daily, prior_region = (
            None if earlier is None else cut_lineage(earlier)
            for earlier in (self.state("daily", DAILY_KEYS, before=batch_id, days=days),
                            self.state("regional", REGION_KEYS, before=batch_id, days=days)))
        out = A.ban_feedback(clicks, banned, self.threshold, prior_daily=prior_daily, reuse=keep)
        out_job.write(_plus_prior(out["daily_delta"], prior_daily, DAILY_KEYS), "daily", batch_id,
                       ["day"])
        per_interval = keep(out["passing"].groupBy("__batch", *REGION_KEYS)
                            .agg(F.count("*").alias("n")))
        region_delta = per_interval.groupBy(*REGION_KEYS).agg(F.sum("n").alias("n"))
        out_job.write(_plus_prior(region_delta, prior_region, REGION_KEYS), "regional", batch_id,
                       ["day"])
        out_job.write(per_interval.select(A.batch_start(F.col("__batch")).alias("batch_start"),
                                           *REGION_KEYS, "n",
                                           F.current_timestamp().alias("inserted_at")),
                       "regional_batches", batch_id)
        out_job.write(out["bans"].select("user_id", "ban_batch",
                                          A.batch_start(F.col("ban_batch") + 1).alias("listed_at")),
                       "bans", batch_id)
        for name, keys in (("daily", DAILY_KEYS), ("regional", REGION_KEYS), ("bans", ["user_id"])) if out_job is self.job else ():
            out_job.maybe_snapshot(name, keys, batch_id, self.snapshot_every, TABLE_SCHEMAS.get(name))
        for df in kept:
            df.unpersist()

    def run(self, source_folder: str | None = None, max_files_per_trigger: int | None = None,
            flush: bool = True) -> None:
        """Process what has landed; with ``flush`` also the rows held at the end."""
        self.tail = None
        stream = stream_table(self.spark, source_folder or self.folder, "adclick_log",
                              max_files_per_trigger)
        run_batches(stream, self.job, self.process)
        if flush:
            self.flush()

    # final tables -----------------------------------------------------------
    def daily(self) -> DataFrame:
        s = self.state("daily", DAILY_KEYS)
        if s is None:
            return self.spark.createDataFrame([], "day string, user_id bigint, ad_id bigint, n bigint")
        return s.where(F.col("n") > 0).select(*DAILY_KEYS, "n")

    def regional(self) -> DataFrame:
        s = self.state("regional", REGION_KEYS)
        if s is None:
            return self.spark.createDataFrame(
                [], "day string, ad_id bigint, province string, city string, n bigint")
        return s.select(*REGION_KEYS, "n")

    def regional_batches(self) -> DataFrame:
        t = self.final("regional_batches")
        if t is None:
            return self.spark.createDataFrame(
                [], "batch_start timestamp, day string, ad_id bigint, province string, city string, "
                    "n bigint, inserted_at timestamp")
        return t.select("batch_start", *REGION_KEYS, "n", "inserted_at")

    def compact(self, name: str, keys: list[str]) -> DataFrame:
        """Write the current values of changelog ``name`` as a plain snapshot and read it back."""
        path = f"{self.job.root}/{name}_snapshot"
        snap = self.state(name, keys)
        snap.drop("batch_id").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def ad_click_stream(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                    max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Run the ad-click job over the click table; final daily counts per (day, user, ad)."""
    job = AdClickJob(spark, folder, threshold, root)
    job.run(max_files_per_trigger=max_files_per_trigger)
    return job.daily()


def ad_daily_clicks_merge(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                          max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """The keyed daily-count table after the last batch, compacted to a snapshot."""
    job = AdClickJob(spark, folder, threshold, root)
    job.run(max_files_per_trigger=max_files_per_trigger)
    snap = job.compact("daily", DAILY_KEYS)
    return snap.where(F.col("n") > 0).select(*DAILY_KEYS, "n")


def ad_click_batch_append(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                          max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Per arrival interval, regional click counts appended with their insert time."""
    job = AdClickJob(spark, folder, threshold, root)
    job.run(max_files_per_trigger=max_files_per_trigger)
    return job.regional_batches()


def ad_stream_restart(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                      pieces: int = 4, stop_after: int = 2, root: str | None = None) -> DataFrame:
    """Replay the clicks in ``pieces``, stop after ``stop_after``, resume from the checkpoint.

    The pieces are cut on odd seconds, so the stop falls inside an arrival
    interval. The second run starts from the same checkpoint and tables; its
    final daily counts equal those of an uninterrupted run.
    """
    root = root or run_folder(spark, "ad_stream_restart")
    landing = f"{root}/landing"
    read_table(spark, folder, "ad_blacklist").write.mode("overwrite").parquet(f"{landing}/ad_blacklist.parquet")
    parts = time_pieces(read_table(spark, folder, "adclick_log"), "arrived", pieces, align_seconds=7)
    job = AdClickJob(spark, landing, threshold, f"{root}/job")
    for number, part in enumerate(parts):
        if number == stop_after:
            job = AdClickJob(spark, landing, threshold, f"{root}/job")
        part.write.mode("append").parquet(f"{landing}/adclick_log.parquet")
        job.run(flush=number in (stop_after - 1, pieces - 1))
    return job.daily()


def ad_click_stream_regional(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                             max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Final regional totals of the ad-click job: bans applied over time, no burst filter."""
    job = AdClickJob(spark, folder, threshold, root)
    job.run(max_files_per_trigger=max_files_per_trigger)
    return job.regional()


def ad_click_stream_bans(spark: SparkSession, folder: str, threshold: int = A.BAN_THRESHOLD,
                         max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Users banned by the ad-click job, with the start of the first arrival batch they are banned from."""
    job = AdClickJob(spark, folder, threshold, root)
    job.run(max_files_per_trigger=max_files_per_trigger)
    bans = job.bans()
    if bans is None:
        return spark.createDataFrame([], "user_id bigint, banned_from timestamp")
    return bans.select("user_id", F.col("listed_at").alias("banned_from"))
