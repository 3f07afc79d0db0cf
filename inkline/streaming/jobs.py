"""Structured Streaming jobs: dump files, topic pages and stored documents as they arrive.

Each job reads Parquet files landing in a folder and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off.

* File sinks (``bucket_collections_stream``, ``title_export_stream``) are
  exactly-once through the sink's commit log.
* Jobs that write two outputs per micro-batch (results and quarantine) use
  ``foreachBatch`` and write each batch into its own ``batch_id=<n>`` folder
  in overwrite mode, so a batch replayed after a failure replaces its own
  output instead of adding to it.

Documents are routed by ``created_at`` whatever their arrival order: the
bucket number is a stateless projection, so a late document lands in its own
bucket's folder on a later trigger and nothing is dropped.  There is no
watermark, because dropping late rows is exactly what must not happen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

import datetime as dt

from inkline.functions.text import contains_any
from inkline.functions.time import BUCKET_ORIGIN, BUCKET_WIDTH, bucket_end, bucket_no, bucket_start
from inkline.operators.topics import LISTING_URL_PREFIX, crawl_keywords
from inkline.sources import dump as D
from inkline.sources import html as H
from inkline.sources.html import with_topic_details, with_topic_links

DUMP_SCHEMA = "file string, line_no bigint, value string"
TOPIC_PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"
ALERT_SCHEMA = "group_name string, link string, alert_at timestamp"
STORE_DOC_SCHEMA = ("oid string, id bigint, title string, detail string, created_at timestamp, "
                    "inserted_at timestamp")
EXPORT_EVERY = "20 minutes"


def _source(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def citation_edges_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          trigger: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Citation edges of dump files as they land; every file must arrive whole.

    A dump file must land as one Parquet file (``file=<name>/``), so one trigger
    holds all of its lines.

    Edges go to ``out/edges``, rejected citation lines to ``out/rejects``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        cites = D.citations_with_reasons(batch).persist()
        cites.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/edges", batch_id))
        cites.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/rejects", batch_id))
        cites.unpersist()

    stream = _source(spark, source, DUMP_SCHEMA, files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def topic_details_stream(spark: SparkSession, source: str, out: str, checkpoint: str, tz: str = "Asia/Shanghai",
                         trigger: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Post time and detail of topic pages as they land: ``out/details`` and ``out/rejects``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        details = H.topic_details_all(batch, tz).persist()
        details.where(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/details", batch_id))
        details.where(F.col("reason").isNotNull()).select("page_id", "url", "reason", "post_time_str") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/rejects", batch_id))
        details.unpersist()

    stream = _source(spark, source, TOPIC_PAGE_SCHEMA, files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def group_of_url(url: str, prefix: str = LISTING_URL_PREFIX) -> Column:
    """Every group name that a listing URL may belong to: what follows the prefix, up to each later slash."""
    parts = F.split(F.substr(F.col(url), F.lit(len(prefix) + 1)), "/")
    names = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.when(F.startswith(F.col(url), F.lit(prefix)), F.slice(names, 1, F.size(names) - 1))


def topic_alerts_stream(spark: SparkSession, groups: DataFrame, listings: str, topics: str, out: str, checkpoint: str,
                        tz: str = "Asia/Shanghai", trigger: str | None = None,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """One alert ``(group_name, link, alert_at)`` for each topic that fits a group's keywords, under ``out/batch_id=<n>``.

    Listing and topic pages are two streams joined on the link, however far apart they are fetched; ``alert_at`` is when
    both sides were first there.  The join's state holds which keywords a page has, not its text.  Each
    micro-batch leaves out topics that earlier ones stored, and a batch that is repeated after a failure replaces
    its own output.  ``groups``, the crawl settings, is read when the stream starts.
    """
    keywords = crawl_keywords(groups)
    words = sorted({w for r in keywords.collect() for w in (*r.filter_list, *r.exclude_list)})
    listed = with_topic_links(_source(spark, listings, TOPIC_PAGE_SCHEMA, files_per_trigger)) \
        .select("title", "link", F.col("fetched_at").alias("listed_at"), F.explode(group_of_url("url")).alias("group_name")) \
        .join(keywords, "group_name")
    in_title = [contains_any(c, "title") for c in ("filter_list", "exclude_list")]
    listed = listed.where(~in_title[1]).select(
        "group_name", "link", "listed_at", "exclude_list",
        F.when((F.size("filter_list") > 0) & ~in_title[0], F.col("filter_list")).alias("still_wanted"))
    in_detail = F.filter(F.array(*map(F.lit, words)).cast("array<string>"), lambda w: F.instr(F.col("detail"), w) > 0)
    opened = with_topic_details(_source(spark, topics, TOPIC_PAGE_SCHEMA, files_per_trigger), tz).select(
        F.col("url").alias("link"), "fetched_at", in_detail.alias("words"))
    matches = listed.join(opened, "link").where(
        (F.col("still_wanted").isNull() | F.arrays_overlap("still_wanted", "words")) & ~F.arrays_overlap("exclude_list", "words")) \
        .select("group_name", "link", F.greatest("listed_at", "fetched_at").alias("alert_at"))
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("overwrite").parquet(_batch_path(out, -1))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.parquet(out).where(F.col("batch_id") < batch_id)
        batch.groupBy("group_name", "link").agg(F.min("alert_at").alias("alert_at")) \
            .join(earlier, ["group_name", "link"], "left_anti").write.mode("overwrite").parquet(_batch_path(out, batch_id))

    writer = matches.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def with_buckets(docs: DataFrame, origin: dt.datetime = BUCKET_ORIGIN, width: dt.timedelta = BUCKET_WIDTH,
                 ts: str = "created_at") -> DataFrame:
    """Adds ``batch_no``, ``window_start`` and ``window_end`` of each document's bucket (20 minutes by default)."""
    b = bucket_no(ts, origin, width)
    return docs.select("*", b.alias("batch_no")).select(
        "*", bucket_start("batch_no", origin, width).alias("window_start"),
        bucket_end("batch_no", origin, width).alias("window_end"))


def bucket_collections_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              trigger: str | None = None, files_per_trigger: int | None = None,
                              origin: dt.datetime = BUCKET_ORIGIN,
                              width: dt.timedelta = BUCKET_WIDTH) -> StreamingQuery:
    """Documents written to ``out/batch_no=<n>`` by creation time, exactly once."""
    stream = with_buckets(_source(spark, source, STORE_DOC_SCHEMA, files_per_trigger), origin, width)
    writer = (stream.select("oid", "id", "batch_no", "window_start", "window_end").writeStream
              .format("parquet").partitionBy("batch_no").option("path", out)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def title_export_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        trigger: str | None = EXPORT_EVERY, files_per_trigger: int | None = None,
                        origin: dt.datetime = BUCKET_ORIGIN,
                        width: dt.timedelta = BUCKET_WIDTH) -> tuple[StreamingQuery, StreamingQuery]:
    """Each batch's titles as UTF-8 text with CR LF endings under ``out/text/batch_no=<n>``.

    A second query on the same source records which document produced which
    line under ``out/lines`` (``oid, batch_no, line``).  Both sinks commit
    exactly once; an empty micro-batch writes nothing.  The default trigger
    fires every 20 minutes; ``trigger=None`` drains what has landed and stops.
    """
    docs = with_buckets(_source(spark, source, STORE_DOC_SCHEMA, files_per_trigger), origin, width)
    exported = docs.select("oid", "batch_no", F.coalesce("title", F.lit("null")).alias("line"))
    text = (exported.select(F.col("line").alias("value"), "batch_no").writeStream.format("text")
            .option("lineSep", "\r\n").partitionBy("batch_no").option("path", f"{out}/text")
            .option("checkpointLocation", f"{checkpoint}/text"))
    manifest = (exported.writeStream.format("parquet").partitionBy("batch_no").option("path", f"{out}/lines")
                .option("checkpointLocation", f"{checkpoint}/lines"))
    return _trigger(text, trigger).start(), _trigger(manifest, trigger).start()
