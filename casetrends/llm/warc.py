"""Web archives (WARC) written and read by Spark tasks.

A large archive is read in splits, and a split begins anywhere. Every place where
the format's magic occurs is a candidate for a record; the magic may also stand
inside a page. Each candidate names the offset where its successor must begin.
Only candidates on the chain that starts at the file's first byte are records.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends.llm.tables import stored, table
from casetrends.llm.text import slices
from casetrends.session import work_dir

MAGIC, GAP = "WARC/1.", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SPLIT = ["file", "block"]


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes a response record for each page; every task writes files of its own.

    A null page is empty. A null URL leaves its header out.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"\s", ""), F.lit("\r\n"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\n"), F.coalesce(uri, F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(body) + len(HTTP)).cast("string"), F.lit(GAP + HTTP), body)
    pages.select(record.alias("record")).write.option("lineSep", GAP).text(path)


def _payload(block: bytes, head: bytes) -> bytes:
    """A record's content without the HTTP headers in front of it."""
    if re.search(rb"(?im)^content-type:\s*application/http", head):
        return block.partition(b"\r\n\r\n")[2]
    return block


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows each magic of a split, with offsets from the split's first one.

    ``next`` is where the successor's magic must stand. The payload is described if it lies
    before the next magic; ``bytes`` is null otherwise, as for a candidate without a valid header.
    """
    here, at, number = None, 0, 0
    for batch in (part for whole in batches for part in slices(whole, "text")):
        out = []
        for file, block, text in zip(*(batch[name].to_pylist() for name in ("file", "block", "text"))):
            if here != (file, block):
                here, at, number = (file, block), 0, 0
            head, gap, rest = text.partition(b"\r\n\r\n")
            size = re.search(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$", head)
            following = page = length = digest = None
            if gap and size:
                n = int(size[1])
                following = at + len(MAGIC) + len(head) + 4 + n + 4
                found = re.search(rb"(?im)^warc-record-id:[ \t]*<urn:page:(-?\d+)>", head)
                page = found[1].decode() if found else None
                if n <= len(rest):
                    payload = _payload(rest[:n], head)
                    length, digest = len(payload), _digest(payload)
            out.append((file, block, number, at, len(text) + len(MAGIC), following, page, length, digest))
            at += len(text) + len(MAGIC)
            number += 1
        # Ids pass through pandas, which would round large integers beside a null; as text they stay exact.
        kinds = [pa.string(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)],
                                         ["file", "block", "number", "at", "size", "next", "page", "bytes", "digest"])


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between one magic and the next, in order; those before a file's first magic come first."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("text"))


def _leave(rows: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a split, the first offset on its chain that is no candidate of the split."""
    at, leaves = rows["at"].to_numpy(), rows["next"].to_numpy().copy()
    order = np.argsort(at)
    at, leaves = at[order], leaves[order]
    while True:  # each round doubles the jump
        place = np.minimum(np.searchsorted(at, leaves), len(at) - 1)
        inside = at[place] == leaves
        if not inside.any():
            return pd.DataFrame({"file": rows["file"].iloc[0], "at": at, "leaves": leaves})
        leaves = np.where(inside, leaves[place], leaves)


def _walk(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a split on the chain from its ``entry``."""
    following = dict(zip(rows["at"].tolist(), rows["next"].tolist()))
    at, reached = int(rows["entry"].iloc[0]), set()
    while at in following and at not in reached:
        reached.add(at)
        at = following[at]
    return rows[rows["at"].isin(reached)].drop(columns="entry")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of uncompressed archives: ``page_id``, ``payload_bytes``, ``payload_digest``.

    Behind a damaged record the chain is broken and the rest of that file is left out.
    """
    fragments = _fragments(spark, path)
    found = stored(fragments.mapInArrow(
        _candidates, "file string, block long, number long, at long, size long, next long, page string, bytes long, digest string"),
        "records")
    # A split's first offset follows from the lengths of the splits before it.
    ends = found.groupBy(SPLIT).agg(F.sum("size").alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = ends.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MAGIC))
    places = found.drop("size").join(bases, SPLIT).withColumns({
        "at": F.col("at") + F.col("base"), "next": F.col("next") + F.col("base")}).drop("size", "base")
    links = stored(places.where("next IS NOT NULL"), "links")

    jumps = links.groupBy(SPLIT).applyInPandas(_leave, "file string, at long, leaves long")
    reached = jumps.where("at = 0").select("file", "at")
    splits = ends.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    if splits > 1:
        # Only the file's start and the places where some split is left can be entered.
        entries = jumps.select("file", F.col("leaves").alias("at")).union(reached).distinct()
        jumps = stored(jumps.join(entries, ["file", "at"], "left_semi"), "jumps")
        for _ in range(math.ceil(math.log2(splits))):
            further = reached.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
            reached = stored(reached.union(further).distinct(), "reached")
            second = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("last"))
            jumps = stored(jumps.join(second, ["file", "leaves"], "left").select(
                "file", "at", F.coalesce("last", "leaves").alias("leaves")), "jumps")
    entered = links.join(reached, ["file", "at"]).groupBy(SPLIT).agg(F.min("at").alias("entry"))
    records = stored(links.join(entered, SPLIT).groupBy(SPLIT).applyInPandas(_walk, links.schema), "reached")

    whole = records.select("page", "bytes", "digest").where("bytes IS NOT NULL")
    torn = records.where("bytes IS NULL").select("file", F.col("at").alias("first"), F.col("next").alias("last"))
    if not torn.isEmpty():
        whole = whole.unionByName(_rejoined(fragments, places, records.select("file", "at").withColumn("first", F.col("at")), torn))
    return whole.select(F.col("page").cast("long").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments with their number within their split."""
    here, number = None, 0
    for batch in batches:
        numbers = []
        for own in zip(batch["file"].to_pylist(), batch["block"].to_pylist()):
            here, number = own, number + 1 if own == here else 0
            numbers.append(number)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], ["file", "block", "text", "number"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Page and payload of records that are whole again."""
    for batch in batches:
        texts = [MAGIC.encode().join(part["text"] for part in parts) for parts in batch["parts"].to_pylist()]
        whole = pa.RecordBatch.from_arrays([pa.array([str(k) for k in range(len(texts))]), pa.array([0] * len(texts)),
                                            pa.array(texts, pa.binary())], ["file", "block", "text"])
        for found in _candidates(iter([whole])):
            yield found.select(["page", "bytes", "digest"])


def _rejoined(fragments: DataFrame, places: DataFrame, starts: DataFrame, torn: DataFrame) -> DataFrame:
    """Records that hold the magic themselves, put together from the fragments between their ends."""
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = (places.join(starts, ["file", "at"], "left").withColumn("first", F.last("first", ignorenulls=True).over(so_far))
             .join(torn, ["file", "first"]).where("at < last").select(*SPLIT, "number", "at", "first"))
    return (fragments.mapInArrow(_number, "file string, block long, text binary, number long")
            .join(owned, [*SPLIT, "number"]).groupBy("file", "first")
            .agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
            .select("parts").mapInArrow(_describe, "page string, bytes long, digest string"))


def with_revisits(records: DataFrame, least: int = 0) -> DataFrame:
    """``records`` with ``record_type`` and ``refers_to``.

    Of records with equal payloads of at least ``least`` bytes, the one with the largest ``page_id``
    is the response and the others revisit it. All smaller ones are responses.
    """
    same = ["payload_digest", "payload_bytes"]
    last = records.groupBy(same).agg(F.max("page_id").alias("last"))
    again = (F.col("payload_bytes") >= least) & (F.col("page_id") < F.col("last"))
    return records.join(last, same).select(
        "page_id", "payload_bytes", "payload_digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("last")).alias("refers_to"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``pages`` table to web archives in the session's work folder, reads them back and finds repeated pages."""
    path = work_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    write_archives(table(spark, data_dir, "pages"), path)
    return with_revisits(stored(read_records(spark, path), "payloads"))
