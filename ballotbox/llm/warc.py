"""WARC archives: writing web pages with revisit records, and reading archives in parallel.

Writing is a text write: a record starts with its version line and ends with
an empty line, so each DataFrame row is one record and each task writes one
archive.  A payload that is repeated is stored once, as a response; the other
pages get revisit records that refer to it.

Reading splits archives wherever the version line occurs, also inside
payloads, and then finds out which of these candidates are records.  Each
candidate names its successor's offset by its Content-Length.  Inside one
split of a file the chains are followed by the task that holds it; between
splits, pointer jumping from the start of the file decides.  Only candidates
on the chain that begins at offset 0 are records.

Null payloads are written as empty ones and null URLs leave out the header.
Rows with the same id are separate records.  A null id is read back as null.
An archive without records gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.llm.tables import stored
from ballotbox.session import new_run_folder

VERSION_LINE = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"

# Smaller payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 100

RECORD_DATE = "2026-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (id, url, payload) with ``digest`` and ``refers_to``.

    ``refers_to`` is the smallest id with the same payload, and null for that
    page itself, for unique payloads and for those under ``min_bytes``.  Only
    ids and digests are shuffled; pages meet the list of repeats, which is
    broadcast if it is small.
    """
    pages = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (
        pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first_id")
    )
    return pages.join(broadcast_if_small(first), "digest", "left").select(
        "id", "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"),
    )


def _header(name: str, value) -> F.Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _uri(record_id) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (id, url, payload, digest, refers_to) as WARC files in the new ``folder``."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(BLANK_LINE), body)
    record = F.concat(
        F.lit(VERSION_LINE),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _uri(F.col("id"))),
        _header("WARC-Date", F.lit(RECORD_DATE)),
        F.coalesce(_header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.coalesce(_header("WARC-Refers-To", F.when(revisit, _uri(F.col("refers_to")))), F.lit("")),
        F.when(revisit, _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n\r"),
    )
    # The writer ends each row with the last line feed of the record.
    pages.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\n").text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every version line: file, block, local offset after the line, value.

    Hadoop's reader gives a piece to the split in which it starts, so running
    sums of piece lengths inside a split locate each piece without a shuffle.
    """
    @F.pandas_udf("long")
    def running_offset(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        place, reached = None, 0
        for files, blocks, sizes in batches:
            offsets = []
            for file, block, size in zip(files, blocks, sizes, strict=True):
                if (file, block) != place:
                    place, reached = (file, block), 0
                offsets.append(reached)
                reached += size
            yield pd.Series(offsets, dtype="int64")

    raw = spark.read.option("lineSep", VERSION_LINE).text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    size = (F.octet_length("value") + len(VERSION_LINE)).cast("long")
    return raw.withColumn("size", size).withColumn("local", running_offset.asNondeterministic()("file", "block", "size"))


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``start``: the offset in the file of the version line before each piece."""
    blocks = pieces.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    placed = pieces.join(broadcast_if_small(blocks), ["file", "block"])
    return placed.withColumn("start", F.col("base") + F.col("local") - len(VERSION_LINE)).where("start >= 0")


_LINK = T.StructType([T.StructField("file", T.StringType()), T.StructField("block", T.LongType()),
                      T.StructField("start", T.LongType()), T.StructField("next", T.LongType())])


def _leave_block(links: pd.DataFrame) -> pd.DataFrame:
    """Point each candidate of one split at the first offset of its chain outside the split's candidates."""
    links = links.sort_values("start", ascending=False)
    exits: dict[int, int] = {}
    for start, following in zip(links["start"], links["next"], strict=True):
        exits[start] = exits.get(following, following)
    return links.assign(next=links["start"].map(exits))


def _follow(links: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one split on the chain that begins at its entry."""
    following = dict(zip(links["start"], links["next"], strict=True))
    kept, at = set(), links["entry"].iloc[0]
    while at in following:
        kept.add(at)
        at = following[at]
    return links.loc[links["start"].isin(kept), ["file", "block", "start", "next"]]


def reachable_records(candidates: DataFrame) -> DataFrame:
    """The candidates (file, block, start, next) on the chain from offset 0 of their file.

    Pointers first leave their split, then double their reach in every step,
    so a file of n splits takes about log2(n) steps.
    """
    candidates = stored(candidates.where("next > start"), "warc-candidates")
    jumps = stored(candidates.groupBy("file", "block").applyInPandas(_leave_block, _LINK), "warc-jumps")
    entries = candidates.where("start = 0").select("file", "start")
    found = entries.count()
    while found:
        reached = entries.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = reached.join(candidates.select("file", "start"), ["file", "start"], "left_semi")
        wider = stored(entries.union(reached).distinct(), "warc-entries")
        count = wider.count()
        if count == found:
            break
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(further, ["file", "next"], "left").select(
            "file", "block", "start", F.coalesce("further", "next").alias("next")), "warc-jumps")
        entries, found = wider, count
    entry = entries.join(candidates, ["file", "start"]).groupBy("file", "block").agg(F.min("start").alias("entry"))
    return candidates.join(entry, ["file", "block"]).groupBy("file", "block").applyInPandas(_follow, _LINK)


def _field(name: str) -> F.Column:
    value = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all uncompressed WARC/1.1 files in ``folder``.

    Columns: file, start (offset), type, record_id, refers_to, url, digest (as
    the header states it) and payload (the block after the HTTP header).
    """
    placed = _placed(_pieces(spark, folder))
    head = F.substring_index("value", BLANK_LINE, 1)
    length = F.regexp_extract("head", r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")
    body_at = F.octet_length("head") + len(VERSION_LINE) + len(BLANK_LINE)
    candidates = placed.withColumn("head", head).select(
        "file", "block", "start", (F.col("start") + body_at + length + len(BLANK_LINE)).alias("next"))
    records = reachable_records(candidates).select("file", "start", F.lit(True).alias("is_record"))
    # A piece that is no record is the rest of a payload with a version line in it; the record before it owns it.
    so_far = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("is_record"), F.col("start")), ignorenulls=True).over(so_far)
    pieces = candidates.select("file", "start").join(records, ["file", "start"], "left").withColumn("owner", owner)
    rest = stored(pieces.where("is_record is null").select("file", "start", "owner"), "warc-rest")
    owners = rest.where("owner is not null").select("file", F.col("owner").alias("start"), "owner").distinct()
    marked = placed.select("file", "start", "value").join(broadcast_if_small(rest.union(owners)), ["file", "start"], "left")
    parts = marked.where("owner is not null").groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = parts.select("file", F.col("owner").alias("start"), F.array_join("parts.value", VERSION_LINE).alias("value"))
    outside = rest.where("owner is null").select("file", "start")
    whole = marked.where("owner is null").select("file", "start", "value").join(
        broadcast_if_small(outside), ["file", "start"], "left_anti")
    return _parsed(whole.union(joined))


def _parsed(records: DataFrame) -> DataFrame:
    """Header fields and payload of whole records (file, start, value)."""
    split = records.withColumn("head", F.substring_index("value", BLANK_LINE, 1))
    # What follows the header is the block and an empty line; the block has an HTTP header of its own.
    block = F.expr("substring(value, length(head) + 5, length(value) - length(head) - 8)")
    page_id = lambda name: F.regexp_extract(_field(name), "^<urn:page:(.*)>$", 1)
    return split.withColumn("block", block).select(
        "file", "start",
        _field("WARC-Type").alias("type"),
        F.when(page_id("WARC-Record-ID") != "", page_id("WARC-Record-ID")).alias("record_id"),
        F.when(page_id("WARC-Refers-To") != "", page_id("WARC-Refers-To")).alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "").alias("digest"),
        F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4)").alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and list what the archives hold, one row per page.

    Size and digest are those of the full payload as read back; a revisit
    takes them from the response that it refers to.
    """
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    folder = f"{new_run_folder(spark, 'warc')}/archives"
    write_archives(with_revisits(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))), folder)
    revisit = F.col("type") == "revisit"
    records = stored(read_archives(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(~revisit, F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to")), "warc-listing")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    full = responses.groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.first("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.drop("payload_bytes").join(full, ["refers_to", "payload_digest"], "left"))
