"""Deterministic, sharded WARC archives.

Pages are range-sorted by id, and every task writes its range as gzip-compressed
WARC files that roll over at a compressed size. Headers and digests are made
anew from the payload. Of equal payloads only the first is stored; the others
become revisit records that point to it.

A file is written under a temporary name, renamed when complete, and named for
its content, so a repeated task can't leave half a file or a second version. The
manifest, written last, lists the files that belong to the archive; readers use
nothing else.

Defined cases: a null payload is empty; payloads under ``REVISIT_BYTES`` are
always stored; null ids sort first; of equal payloads, every row with the
smallest id is stored, and all are if none has an id; an empty table gives an
empty manifest.
"""

import gzip
import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.llm.common import use_text_batches

REVISIT_BYTES = 100
ROLL_BYTES = 256 * 2**20
CAPTURED = "2020-01-01T00:00:00Z"
MANIFEST = "file string, n_records long, n_bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def payload_of(html: str | None) -> bytes:
    return (html or "").encode("utf-8", "replace")


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    """One WARC record with its HTTP response header; a revisit has the header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name(page_id),
        "WARC-Date": captured,
        "WARC-Target-URI": " ".join(url.split()) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "WARC-Refers-To": name(refers_to) if kind == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


class RollingWriter:
    """Writes one task's records to files of about ``roll_bytes``, each named for its content when complete."""

    def __init__(self, folder: str, roll_bytes: int):
        self.store, self.folder = files.FileSystem.from_uri(folder)
        self.roll_bytes, self.out, self.done = roll_bytes, None, []

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.digest, self.size, self.count = self.store.open_output_stream(self.temporary), hashlib.sha256(), 0, 0
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.size, self.count = self.size + len(member), self.count + 1
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        self.out, sha256 = None, self.digest.hexdigest()
        name = f"pages-{sha256[:32]}.warc.gz"
        if self.store.get_file_info(f"{self.folder}/{name}").type == files.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{name}")
        else:  # an earlier attempt of this task completed the same file
            self.store.delete_file(self.temporary)
        self.done.append({"file": name, "n_records": self.count, "n_bytes": self.size, "sha256": sha256})


def as_uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else "file://" + os.path.abspath(folder)


def revisits(pages: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of the pages whose payload an earlier page has, each pair once."""
    digests = (
        pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
        .where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("id", "digest")
        .agg(F.count("*").alias("n"))
    )
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.sum("n").alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    return digests.drop("n").join(first.drop("n"), "digest").where("NOT id <=> refers_to").select("id", "digest", "refers_to")


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, captured: str = CAPTURED, id_col="page_id", url_col="url", html_col="html") -> str:
    """Write ``pages`` to the new folder ``folder``, which every executor must reach, and return the manifest's path.

    The html is shuffled once, to sort it. What is known about revisits travels
    in the same sort as rows of their own, each just ahead of its page.
    """
    use_text_batches(pages.sparkSession)
    root = as_uri(folder)
    store, path = files.FileSystem.from_uri(root)
    store.create_dir(f"{path}/records", recursive=True)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    marks = revisits(rows).select("id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to", F.lit(0).alias("is_page"))
    full = rows.select("id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"), "url", "html", F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("is_page"))
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "digest"]
    ranged = full.union(marks).repartitionByRange(partitions, *order).sortWithinPartitions(*order, "is_page", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, marked = RollingWriter(f"{root}/records", roll_bytes), (None, None, None)
        for batch in batches:
            for row in batch.to_pylist():
                key = row["id"], row["digest"]
                if not row["is_page"]:
                    marked = (*key, row["refers_to"])
                    continue
                repeats = marked[:2] == key and marked[2] is not None
                payload = payload_of(row["html"])
                writer.write(record("revisit" if repeats else "response", row["id"], row["url"], payload, row["digest"], marked[2] if repeats else None, captured))
        writer.close()
        if writer.done:
            yield pa.RecordBatch.from_pylist(writer.done)

    manifest = f"{root}/manifest"
    ranged.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return manifest


def parse_archive(stream) -> Iterator[dict]:
    """The records of one decompressed archive: their header fields, with the payload's size and digest checked."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
        yield {
            "page_id": number("WARC-Record-ID"),
            "payload_bytes": length,
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"),
        }


def read_archive(spark: SparkSession, manifest: str) -> DataFrame:
    """A row per record of the files that the manifest lists. Each file is read as a stream."""
    folder = manifest.removesuffix("/manifest") + "/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = files.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    some = []
                    for found in parse_archive(stream):
                        some.append(found)
                        if len(some) == 1000:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some = []
                    yield pa.RecordBatch.from_pylist(some, schema)

    listed = spark.read.schema(MANIFEST).parquet(manifest).select("file")
    return listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInArrow(read, RECORDS)
