"""Web archives (WARC) with a two-level capture index.

Pages are written as one compressed WARC record each, so that a record can be
read by its byte range.  The capture index holds a line per record, sorted by
the address with its host reversed (``com,example)/path``) and packed in
compressed blocks; next to each index file lies a directory with the first key
of every block.  A lookup searches the list of index files, then the directory,
reads one block and gets the range of the record.

Files go through Arrow's file systems, so the folder may be local to a shared
mount or in an object store.  Every attempt at a task writes files under new
names, and only those of the attempt that succeeded are ever referred to.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed
from lakesmith.session import new_run_dir
from lakesmith.sources.tables import read_table

#: Smaller payloads are always stored, since a reference takes as much room.
LEAST_SHARED_BYTES = 100
BLOCK_LINES = 1000
#: Records of so many bytes of one archive file are read by one task.
READ_BYTES = 64 * 2 ** 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str | None, record: object) -> str:
    """The reversed-host form of an address, then the record's id.

    Scheme, port and fragment are left out.  What is no address stays as it is.
    """
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        key = f"{host}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query)
    except ValueError:
        key = url
    return f"{quote(key, safe='/?&=,:;@!$()*+~%')} {record}"


def record_bytes(page_id: object, url: str | None, payload: bytes, digest: str, first: object) -> bytes:
    """One WARC record: a response, or a revisit where ``first`` names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": quote(url or "", safe="/?&=,:;@!$()*+~%#[]'"),
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}
        payload = b""
    head["Content-Length"] = len(http) + len(payload)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def _page(urn: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn)
    return int(found[1]) if found else None


def _int(value: object) -> int | None:
    return None if pd.isna(value) else int(value)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``page_id, url, html`` and return ``key, file, offset, length`` of its record.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    smallest page id is stored and the others refer to it.  Null pages are empty.
    Rows that repeat a page id are records of their own.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page_id, url, html, digest, first in batch.itertuples(index=False):
                    page_id, first = _int(page_id), _int(first)
                    packer = zlib.compressobj(6, wbits=31)
                    data = packer.compress(record_bytes(page_id, url, html.encode(), digest,
                                                        None if first == page_id else first)) + packer.flush()
                    out.write(data)
                    found.append((capture_key(url, page_id), name, offset, len(data)))
                    offset += len(data)
                yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])

    return landed(rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "first")
                  .mapInPandas(write, "key string, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the capture index; returns the first key and name of each index file, in key order."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, offset, blocks, lines = uuid.uuid4().hex, 0, [], []
        with store.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
            def flush() -> int:
                data = zlib.compress("\n".join("\t".join(line) for line in lines).encode())
                out.write(data)
                blocks.append((lines[0][0], str(offset), str(len(data))))
                lines.clear()
                return offset + len(data)

            for batch in batches:
                for row in batch.astype(str).itertuples(index=False):
                    lines.append(row)
                    if len(lines) == BLOCK_LINES:
                        offset = flush()
            if lines:
                offset = flush()
        if blocks:
            with store.open_output_stream(f"{root}/{name}.dir", compression=None) as out:
                out.write("\n".join(map("\t".join, blocks)).encode())
            yield pd.DataFrame({"first": [blocks[0][0]], "name": [name]})

    parts = (captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
             .mapInPandas(write, "first string, name string"))
    return sorted((row.first, row.name) for row in parts.selectExpr("first", "name").toPandas().itertuples(index=False))


class CaptureIndex:
    """Looks up keys, best in key order: the last directory and block are kept."""

    def __init__(self, folder: str, parts: list[tuple[str, str]]):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.parts, self.names = parts, [first for first, _ in parts]
        self.part = self.block = None
        self.blocks, self.lines = [], {}

    def find(self, key: str) -> list[list[str]]:
        """``file, offset, length`` of every record with the key, which may run over a block's end."""
        at = max(0, bisect_right(self.names, key) - 1)
        found = []
        while at >= 0:
            self._open(at)
            block = max(0, bisect_right(self.blocks, key, key=lambda b: b[0]) - 1)
            while block >= 0:
                self._read(at, block)
                found += self.lines.get(key, [])
                if self.blocks[block][0] < key:
                    return found
                block -= 1
            at -= 1
        return found

    def _open(self, at: int) -> None:
        if self.part != at:
            with self.store.open_input_file(f"{self.root}/{self.parts[at][1]}.dir") as file:
                self.blocks = [line.split("\t") for line in file.read().decode().split("\n")]
            self.part, self.block = at, None

    def _read(self, at: int, block: int) -> None:
        if self.block != block:
            _, offset, length = self.blocks[block]
            with self.store.open_input_file(f"{self.root}/{self.parts[at][1]}.idx") as file:
                data = zlib.decompress(file.read_at(int(length), int(offset))).decode()
            self.lines = {}
            for line in data.split("\n"):
                key, *place = line.split("\t")
                self.lines.setdefault(key, []).append(place)
            self.block = block


def read_pages(pages: DataFrame, folder: str, parts: list[tuple[str, str]]) -> DataFrame:
    """Look up every ``page_id, url`` in the index and read its records back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload``; the payload of a revisit is null.  A page that is not in the
    archives has no row.
    """
    @F.pandas_udf("string")
    def key(urls: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([capture_key(url, _int(i)) for url, i in zip(urls, ids)], dtype=object)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(folder, parts)
        for batch in batches:
            found = [place for k in batch["key"] for place in index.find(k)]
            yield pd.DataFrame(found, columns=["file", "offset", "length"]).astype({"offset": "int64", "length": "int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            found = []
            for where, offset, length in batch.itertuples(index=False):
                if where != name:
                    name, file = where, store.open_input_file(f"{root}/{where}")
                head, http, payload = parsed_record(zlib.decompress(file.read_at(length, offset), wbits=31))
                revisit = head["warc-type"] == "revisit"
                digest = head["warc-payload-digest"].removeprefix("sha256:")
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} of {where}")
                found.append((_page(head["warc-record-id"]), int(http["content-length"]), digest, head["warc-type"],
                              _page(head["warc-refers-to"]) if revisit else None, None if revisit else payload))
            yield pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to", "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    if not parts:
        return pages.sparkSession.createDataFrame([], READ_SCHEMA)
    keys = pages.select(key("url", "page_id").alias("key")).distinct()
    places = (keys.repartitionByRange("key").sortWithinPartitions("key")
              .mapInPandas(look_up, "file string, offset long, length long"))
    return (places.repartition("file", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("file", "offset")
            .mapInPandas(read, READ_SCHEMA))


READ_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
               "payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the capture index."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    folder = new_run_dir(spark, "archives")
    folder = re.sub("^(file:)?/(?!/)", "file:///", folder)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    parts = write_index(write_archives(pages, folder), folder)
    return read_pages(pages, folder, parts).drop("payload")
