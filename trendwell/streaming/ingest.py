"""Consume a topic as a stream into the per-30-second summaries.

The stream is decoded with the same column functions as the batch jobs.  Each
micro-batch (``foreachBatch``) then

1. leaves out messages that an earlier micro-batch counted;
2. sets aside values that are not JSON objects (quarantine table);
3. stages its partial per-batch results (counts per term and batch, or the
   batch's first authors) under its epoch;
4. makes every 30-second batch it touched anew from all partials staged for it,
   applies the per-batch cap and stores it under its epoch.

Readers take each batch's newest epoch, so batches are exact whenever their
messages arrive.  Every write replaces the partitions of its own epoch (dynamic
partition overwrite): a micro-batch repeated after a failure leaves the same rows.

The summaries of one consumer share one table partitioned by
``summary, batch_date, run``.  Staged partials lie in folders named after their hour and the times they
cover, so a micro-batch opens only files that hold batches of its own times, however much was
staged before.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import WATCH_WORDS
from trendwell.functions.timecols import utc_date
from trendwell.operators.summaries import count_per_batch, top_k_per_group
from trendwell.operators.tokens import keyword_tokens, watch_tokens
from trendwell.session import fresh_folder
from trendwell.sources import messages as M
from trendwell.sources.stored import read_if_stored, write_partitioned
from trendwell.sources.tables import table_path
from trendwell.sources.topic import Topic, read_topic_stream

# Columns of staged partials and stored summaries (unused ones are null).
ROW_COLUMNS = ["summary", "term", "batch_ts", "seq", "total"]
PARTITIONS = ["summary", "batch_date", "run"]
STORED_TYPES = {"term": "string", "batch_ts": "timestamp", "seq": "bigint", "total": "bigint", "summary": "string", "batch_date": "date", "run": "string"}
# Run of batches taken over from elsewhere; it sorts before every epoch's.
HISTORY_RUN = "a-history"

Finisher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestFolders:
    """The folders of one ingest job, all under ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def summaries(self) -> str:
        return f"{self.root}/summaries"

    @property
    def leaders(self) -> str:
        """The leading terms at every batch time."""
        return f"{self.root}/leaders"

    @property
    def alerts(self) -> str:
        """Those leading terms that did not lead before."""
        return f"{self.leaders}/entered=true"

    @property
    def merges(self) -> str:
        """List of days whose runs were merged into one."""
        return f"{self.root}/merges"

    def table(self, summary: str) -> str:
        """The stored table of one summary."""
        return f"{self.summaries}/summary={summary}"


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Decoded message rows of a topic stream; redelivered messages are still repeated."""
    decoded = M.decode(stream)
    m = M.msg()
    return decoded.select(
        "seq", "topic", "arrival_ts", "batch_ts",
        F.when(m.isNull(), F.col("value")).alias("value"),
        m.isNull().alias("bad"),
        P.kept_hashtag(P.first_hashtag_text(m)).alias("hashtag"),
        P.post_text(m).alias("text"),
        P.screen_name(m).alias("screen_name"),
    )


def epoch_tag(epoch_id: int) -> str:
    """The run that a micro-batch stores its rows under."""
    return f"e{epoch_id:012d}"


def _rows(df: DataFrame, summary: str) -> DataFrame:
    """``df`` in the shared row layout, labelled ``summary``."""
    cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in ROW_COLUMNS[1:]}
    return df.select(
        F.lit(summary).alias("summary"),
        cols["term"].cast("string").alias("term"),
        cols["batch_ts"].cast("timestamp").alias("batch_ts"),
        cols["seq"].cast("bigint").alias("seq"),
        cols["total"].cast("bigint").alias("total"),
    )


def _write(rows: DataFrame, path: str, tag: str) -> None:
    tagged = rows.withColumn("batch_date", utc_date(F.col("batch_ts"))).withColumn("run", F.lit(tag))
    write_partitioned(tagged, path, PARTITIONS)


def _write_quarantine(batch: DataFrame, folders: IngestFolders, tag: str) -> None:
    bad = batch.where(F.col("bad")).select(
        "seq", "topic", "arrival_ts", P.reason_not_object(F.col("value")).alias("reason"), "value",
        F.lit(tag).alias("run"),
    )
    write_partitioned(bad, folders.quarantine, ["run"])


# Staged rows that name the messages a micro-batch counted.
SEEN = "seen"


DAY_SECONDS = 86_400
HOUR_SECONDS = 3600


@dataclass(frozen=True)
class Span:
    """The batches of one UTC day that a micro-batch touches: times in seconds, ends included."""

    first: int
    last: int

    @property
    def slot(self) -> str:
        """Folder of what is staged for this span: its hour's, or the day's if it crosses an hour."""
        hour = self.first // HOUR_SECONDS
        return f"h{hour}" if hour == self.last // HOUR_SECONDS else f"d{self.first // DAY_SECONDS}"

    @property
    def slots(self) -> list[str]:
        """All folders that may hold some of the same batches."""
        hours = range(self.first // HOUR_SECONDS, self.last // HOUR_SECONDS + 1)
        return [f"d{self.first // DAY_SECONDS}", *(f"h{hour}" for hour in hours)]


def _seconds() -> Column:
    return F.unix_seconds("batch_ts")


def _spans(batch: DataFrame) -> dict[int, Span]:
    """The times a micro-batch touches, by day."""
    days = batch.groupBy(F.floor(_seconds() / DAY_SECONDS).alias("day")).agg(F.min(_seconds()).alias("first"), F.max(_seconds()).alias("last"))
    return {r["day"]: Span(r["first"], r["last"]) for r in days.collect()}


STAGED_PARTITIONS = ["slot", "first", "last", "run"]


def _stage(rows: DataFrame, folders: IngestFolders, spans: dict[int, Span], tag: str) -> None:
    """Write a micro-batch's partials; each file holds a stretch of time."""
    place = F.create_map(*(F.lit(x) for day, s in spans.items() for x in (day, f"{s.slot} {s.first} {s.last}")))
    parts = F.split(place[F.floor(_seconds() / DAY_SECONDS)], " ")
    named = rows.select("*", parts[0].alias("slot"), parts[1].cast("long").alias("first"), parts[2].cast("long").alias("last"), F.lit(tag).alias("run"))
    write_partitioned(named.repartitionByRange("batch_ts"), folders.staged, STAGED_PARTITIONS)


def _staged(spark: SparkSession, folders: IngestFolders, spans: dict[int, Span]) -> DataFrame | None:
    """What micro-batches staged for the batches within ``spans``."""
    wanted = ",".join(slot for s in spans.values() for slot in s.slots)
    stored = read_if_stored(spark, f"{folders.staged}/slot={{{wanted}}}", folders.staged)
    if stored is None:
        return None
    low, high = min(s.first for s in spans.values()), max(s.last for s in spans.values())
    times = F.col("batch_ts").between(F.timestamp_seconds(F.lit(low)), F.timestamp_seconds(F.lit(high)))
    return stored.where((F.col("last") >= low) & (F.col("first") <= high) & times)


def _epoch_handler(folders: IngestFolders, partials: Callable[[DataFrame], DataFrame], finishers: dict[str, Finisher]):
    """The ``foreachBatch`` function: stage the micro-batch's counts, then store every batch it touches anew.

    A 30-second batch is made from all counts staged for it so far and stored under the
    micro-batch's run; readers take each batch's newest run.  Messages may so arrive in any
    order and at any time.  A redelivered message repeats its arrival time, hence it is
    looked for among the messages of the same times only.  Every write replaces what an earlier
    attempt at the same micro-batch left.  Returns the micro-batch's last batch time in seconds, or None without messages.
    """

    def handle(batch: DataFrame, epoch_id: int) -> int | None:
        spark, tag = batch.sparkSession, epoch_tag(epoch_id)
        batch = batch.dropDuplicates(["seq"]).persist()
        try:
            spans = _spans(batch)
            if not spans:
                return None
            last = max(s.last for s in spans.values())
            prior = _staged(spark, folders, spans)
            new = batch
            if prior is not None:
                counted = prior.where((F.col("summary") == SEEN) & (F.col("run") < tag)).select("seq")
                new = batch.join(counted, "seq", "left_anti")
            _write_quarantine(new, folders, tag)
            _stage(partials(new).unionByName(_rows(new.select("seq", "batch_ts"), SEEN)), folders, spans, tag)
            staged = _staged(spark, folders, spans)
            if staged is None:
                return last
            staged = staged.where((F.col("summary") != SEEN) & (F.col("run") <= tag))
            touched = staged.where(F.col("run") == tag).select("summary", "batch_ts").distinct()
            merged = staged.join(touched, ["summary", "batch_ts"], "left_semi").select(*ROW_COLUMNS)
            parts = [_rows(finish(merged.where(F.col("summary") == name)), name) for name, finish in finishers.items()]
            _write(reduce(DataFrame.unionByName, parts), folders.summaries, tag)
            return last
        finally:
            batch.unpersist()

    return handle


TREND_SUMMARIES = ("hashtag", "keyword")

# The two topics ---------------------------------------------------------------------------------


def _sum_then_cap(order: Iterable[Column], k: int | None) -> Finisher:
    def finish(staged: DataFrame) -> DataFrame:
        totals = staged.groupBy("term", "batch_ts").agg(F.sum("total").alias("total"))
        return top_k_per_group(totals, "batch_ts", list(order), k)
    return finish


def _first_authors(n: int | None) -> Finisher:
    def finish(staged: DataFrame) -> DataFrame:
        rows = staged.select("seq", "term", "batch_ts").distinct()
        return top_k_per_group(rows, "batch_ts", [F.col("seq").asc()], n)
    return finish


def trend_consumer(folders: IngestFolders, k: int | None = 50, stop_words: Iterable[str] = STOP_WORDS):
    """The ``foreachBatch`` handler for topic trends_in: hashtag and keyword summaries."""
    stop_words = tuple(stop_words)

    def partials(batch: DataFrame) -> DataFrame:
        tags = count_per_batch(batch.where(F.col("hashtag").isNotNull()), "hashtag").withColumnRenamed("hashtag", "term")
        words = keyword_tokens(batch.where(F.col("text").isNotNull()), ["batch_ts"], stop_words)
        words = count_per_batch(words, "keyword").withColumnRenamed("keyword", "term")
        return _rows(tags, "hashtag").unionByName(_rows(words, "keyword"))

    def capped(staged: DataFrame) -> DataFrame:
        return _sum_then_cap([F.col("total").desc(), F.col("term").asc()], k)(staged)

    finishers = dict.fromkeys(TREND_SUMMARIES, capped)
    return _epoch_handler(folders, partials, finishers)


def people_consumer(folders: IngestFolders, n: int | None = 50, terms: Iterable[str] = WATCH_WORDS):
    """The ``foreachBatch`` handler for topic people_in: author sample and watched words."""
    terms = tuple(terms)

    def partials(batch: DataFrame) -> DataFrame:
        authors = batch.where(F.col("screen_name").isNotNull()).select("seq", F.col("screen_name").alias("term"), "batch_ts")
        # a batch's first n authors are among the first n of each micro-batch
        authors = top_k_per_group(authors, "batch_ts", [F.col("seq").asc()], n)
        words = watch_tokens(batch.where(F.col("text").isNotNull()), ["batch_ts"], terms)
        words = count_per_batch(words, "keyword").withColumnRenamed("keyword", "term")
        return _rows(authors, "author").unionByName(_rows(words, "watch"))

    finishers = {"author": _first_authors(n), "watch": _sum_then_cap([], None)}
    return _epoch_handler(folders, partials, finishers)


def run_ingest(spark: SparkSession, topic: Topic, folders: IngestFolders, handler, available_now: bool = True,
               trigger_seconds: int = 30, max_files_per_trigger: int | None = None):
    """Start the ingest stream: to the end of the topic, or on a processing-time trigger without end."""
    stream = decoded_stream(read_topic_stream(spark, topic, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", folders.checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def ingest_trend(spark: SparkSession, topic: Topic, folders: IngestFolders, k: int | None = 50,
                 stop_words: Iterable[str] = STOP_WORDS, **run_options):
    """Consume ``topic`` into the hashtag and keyword summaries under ``folders``."""
    return run_ingest(spark, topic, folders, trend_consumer(folders, k, stop_words), **run_options)


def ingest_people(spark: SparkSession, topic: Topic, folders: IngestFolders, n: int | None = 50,
                  terms: Iterable[str] = WATCH_WORDS, **run_options):
    """Consume ``topic`` into the author sample and watched-word summaries under ``folders``."""
    return run_ingest(spark, topic, folders, people_consumer(folders, n, terms), **run_options)


def newest_runs(stored: DataFrame) -> DataFrame:
    """Stored summary rows with each batch as its newest run left it."""
    newest = stored.groupBy("summary", "batch_ts").agg(F.max("run").alias("run"))
    return stored.join(newest, ["summary", "batch_ts", "run"], "left_semi")


def add_history(rows: DataFrame, folders: IngestFolders) -> None:
    """Store older batches (``summary, term, batch_ts, total``) beside those that ingest writes.

    They count as the oldest run: a batch that ingest stores too, before or after, replaces them.
    """
    rows = rows.withColumn("seq", F.lit(None).cast("bigint")).select(*ROW_COLUMNS)
    _write(rows, folders.summaries, HISTORY_RUN)


def current_runs(spark: SparkSession, folders: IngestFolders) -> str:
    """SQL condition on partitions that leaves out runs which a merged one has replaced."""
    merges = read_if_stored(spark, folders.merges)
    if merges is None:
        return "true"
    runs = merges.groupBy(F.concat_ws(" ", "summary", "batch_date").alias("day")).agg(F.max("run").alias("run")).collect()
    known = json.dumps({r["day"]: r["run"] for r in runs}, sort_keys=True)
    return f"run >= coalesce(from_json('{known}', 'map<string,string>')[concat_ws(' ', summary, batch_date)], '')"


def read_current(spark: SparkSession, folders: IngestFolders) -> DataFrame | None:
    """The stored summaries without the files that merged runs have replaced, or None before the first write."""
    stored = read_if_stored(spark, folders.summaries)
    return None if stored is None else stored.where(current_runs(spark, folders))


def stored_rows(spark: SparkSession, folders: IngestFolders, columns: list[str]) -> DataFrame:
    """The stored summaries of a consumer, each batch as its newest run left it."""
    stored = read_current(spark, folders)
    if stored is None:
        schema = "summary string, term string, batch_ts timestamp, seq bigint, total bigint"
        return spark.createDataFrame([], schema).select(*columns)
    return newest_runs(stored).select(*columns)


def trend_tables(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """``summary, term, batch_ts, total`` of the stored hashtag and keyword summaries."""
    return stored_rows(spark, folders, ["summary", "term", "batch_ts", "total"])


def people_tables(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """``summary, term, batch_ts, seq, total`` of the stored author and watched-word summaries."""
    return stored_rows(spark, folders, ["summary", "term", "batch_ts", "seq", "total"])


def ingest_trend_topic(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay topic trends_in of the log in ``root`` through the streaming ingest.

    Returns the stored hashtag and keyword summaries it wrote.
    """
    folders = IngestFolders(work_dir or fresh_folder(spark, "ingest-trends"))
    ingest_trend(spark, Topic("trends_in", path=table_path(root, "stream_messages")), folders)
    return trend_tables(spark, folders)


def ingest_people_topic(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay topic people_in of the log in ``root`` through the streaming ingest.

    Returns the stored author sample and watched-word counts it wrote.
    """
    folders = IngestFolders(work_dir or fresh_folder(spark, "ingest-people"))
    ingest_people(spark, Topic("people_in", path=table_path(root, "stream_messages")), folders)
    return people_tables(spark, folders)
