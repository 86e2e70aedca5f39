"""Web archives packed as ZIP files: write page records, read them by range.

An archive is a ZIP file of stored members: those under ``archive/`` hold records, each
its own gzip member, and those under ``indexes/`` say where each record lies. The
reader parses the central directory (with its ZIP64 fields), locates the stored
members, and reads single records by their byte range; nothing is extracted. It also
reads archives that other tools wrote, with several members of either kind or no index.
Files are reached through ``pyarrow.fs``, so an archive folder may be on any shared
store it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved, text_of
from linkrank.operators.skew import join_facts
from linkrank.workspace import new_work_dir

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"

#: An archive is closed once its records take this many bytes; it is also what one
#: task holds in memory while writing.
ARCHIVE_BYTES = 32 << 20
#: Payload bytes after which the reader hands its records on.
READ_BYTES = 8 << 20
#: Fixed date of all records, so that equal input gives equal archives.
RECORD_DATE = "2000-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

EOCD, EOCD64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


class Member(NamedTuple):
    """A stored ZIP member: its name and where its bytes lie in the file."""

    name: str
    start: int
    size: int


def store_of(address: str) -> tuple[pafs.FileSystem, str]:
    """The store and the path in it of a file or folder as Spark names it."""
    return pafs.FileSystem.from_uri(store_address(address))


def store_address(address: str) -> str:
    """The address by which ``pyarrow`` knows what Spark calls ``address``."""
    scheme, found, rest = address.partition("://")
    if not found:
        return "file://" + address.removeprefix("file:")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str, payload: bytes, digest: str, length: int, first: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit carries the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[2:2] = [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {record_id(first)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record.

    Records that hold no HTTP message have no HTTP header; their payload is the whole block.
    """

    def fields(part: bytes) -> dict[str, str]:
        lines = part.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[: int(warc["content-length"])]
    if not warc.get("content-type", "").startswith("application/http"):
        return warc, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _read_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: BinaryIO, size: int) -> list[Member]:
    """Members of a ZIP file from its central directory, ZIP64 fields included.

    Raises ``ValueError`` if the file has no directory or a member is compressed.
    """
    tail_start = max(0, size - 22 - 0xFFFF)
    tail = _read_range(file, tail_start, size - tail_start)
    at = tail.rfind(EOCD)
    if at < 0:
        raise ValueError("no central directory")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        locator = _read_range(file, tail_start + at - 20, 20)
        if locator[:4] != LOCATOR64:
            raise ValueError("no ZIP64 locator")
        record = _read_range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != EOCD64:
            raise ValueError("no ZIP64 directory record")
        entries, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = _read_range(file, start, length), 0, []
    for _ in range(entries):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("broken central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the fields that are full above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed")
        local = _read_range(file, offset, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"{name} has no local header")
        n_local_name, n_local_extra = struct.unpack_from("<HH", local, 26)
        members.append(Member(name, offset + 30 + n_local_name + n_local_extra, packed))
        at += 46 + n_name + n_extra + n_comment
    return members


def _archive(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP file with the records and their index."""
    index, at = [], 0
    for page_id, record in records:
        index.append(
            json.dumps(
                {"page_id": page_id, "filename": DATA_MEMBER.split("/")[1], "offset": at, "length": len(record)}
            )
        )
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(zipfile.ZipInfo(DATA_MEMBER), b"".join(record for _, record in records))
        z.writestr(zipfile.ZipInfo(INDEX_MEMBER), "\n".join(index))
    return out.getvalue()


def _writer(folder: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        records: list[tuple[int | None, bytes]] = []

        def close() -> pa.RecordBatch:
            data = _archive(records)
            # A fresh name per attempt: a retried task never meets a half-written file.
            name = f"{uuid.uuid4().hex}.zip"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(data)
            n = len(records)
            records.clear()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "bytes": [len(data)], "records": [n]})

        size = 0
        for batch in batches:
            # Row by row: a batch may hold many large payloads.
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                payload = (r["payload"] or "").encode()
                record = gzip.compress(
                    warc_record(r["id"], r["url"], payload, r["digest"], r["length"], r["first"], r["revisit"]),
                    compresslevel=1,
                    mtime=0,
                )
                records.append((r["id"], record))
                size += len(record)
                if size >= archive_bytes:
                    yield close()
                    size = 0
        if records:
            yield close()

    return write


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page into archives in ``folder``: ``archive, bytes, records``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the smallest id is a response and the others are revisits of it. Rows that repeat
    the smallest id are responses too, as are equal pages of which none has an id. Null
    payloads are empty. The returned table lists the archives to read; files of failed
    attempts are not in it. ``folder`` must be reachable from all workers. An empty table
    gives no archives.
    """
    store, root = store_of(folder)
    store.create_dir(root, recursive=True)
    payload = text_of(payload_col)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(text_of(url_col), r"[\r\n]", "").alias("url"),
        F.sha1(payload.cast("binary")).alias("sha1"),
        F.octet_length(payload).cast("bigint").alias("length"),
        payload.alias("payload"),
    )
    firsts = (
        rows.filter(F.col("length") >= least_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 AND first IS NOT NULL")
    )
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    to_write = (
        join_facts(rows, firsts, ["sha1"], "n", ["id", "url"])
        .withColumn("first", F.col("fact.first"))
        .withColumn("revisit", revisit)
        .select(
            "id",
            "url",
            "length",
            "first",
            "revisit",
            base32_digest("sha1").alias("digest"),
            F.when(~F.col("revisit"), F.col("payload")).alias("payload"),
        )
    )
    return saved(
        to_write.mapInArrow(_writer(folder, archive_bytes), "archive string, bytes bigint, records bigint"),
        "archive-list",
    )


def base32_digest(sha1_hex: str):
    """A hex SHA-1 in upper-case base32, as WARC headers carry it."""
    digits = F.array(*map(F.lit, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
    # Each 5 hex digits are 4 base32 digits; the digest has 40 of the former.
    parts = []
    for i in range(0, 40, 5):
        value = F.conv(F.substring(sha1_hex, i + 1, 5), 16, 10).cast("int")
        parts += [F.get(digits, F.shiftright(value, 15 - 5 * k).bitwiseAND(31)) for k in range(4)]
    return F.concat(*parts)


def _scan_records(file: BinaryIO, member: Member) -> Iterator[tuple[int, int]]:
    """Offset and length of each gzip member of a file of records without an index."""
    start, at, part = 0, 0, zlib.decompressobj(31)
    while at < member.size:
        data = _read_range(file, member.start + at, min(1 << 20, member.size - at))
        at += len(data)
        while data:
            part.decompress(data)
            data = part.unused_data
            if part.eof:
                yield start, at - len(data) - start
                start, part = at - len(data), zlib.decompressobj(31)


def record_places(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Where every record of an archive lies in its file: start and length.

    Lines of an index end in a JSON object with ``filename``, ``offset`` and ``length``;
    what precedes it is for lookups by url. A file of records that no index names is
    scanned. Raises ``ValueError`` if an index names a file that the archive lacks.
    """
    members = stored_members(file, size)
    data = {m.name.removeprefix("archive/"): m for m in members if m.name.startswith("archive/") and m.size}
    places: dict[str, set[tuple[int, int]]] = {name: set() for name in data}
    for m in members:
        if not m.name.startswith("indexes/") or not m.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            continue
        index = _read_range(file, m.start, m.size)
        for line in (gzip.decompress(index) if m.name.endswith(".gz") else index).splitlines():
            _, brace, entry = line.partition(b"{")
            if brace:
                entry = json.loads(brace + entry)
                if entry["filename"] not in data:
                    raise ValueError(f"{m.name} names {entry['filename']}, which is missing")
                places[entry["filename"]].add((int(entry["offset"]), int(entry["length"])))
    return [
        (data[name].start + offset, length)
        for name in data
        for offset, length in sorted(places[name]) or _scan_records(file, data[name])
    ]


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            store, path = store_of(r["archive"])
            with store.open_input_file(path) as file:
                places = record_places(file, r["bytes"])
            yield pa.RecordBatch.from_pydict(
                {
                    "archive": pa.array([r["archive"]] * len(places), pa.string()),
                    "start": pa.array([start for start, _ in places], pa.int64()),
                    "length": pa.array([length for _, length in places], pa.int64()),
                }
            )


def archive_index(archives: DataFrame) -> DataFrame:
    """Where every record of the listed archives lies: ``archive, start, length``."""
    return archives.select("archive", "bytes").mapInArrow(
        _index_rows, "archive string, start bigint, length bigint"
    )


def _page_number(urn: str | None) -> int | None:
    """The page id in a record id of ``write_archives``; null for ids of other tools."""
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdecimal() else None


def _described(data: bytes, archive: str) -> dict:
    """A record as a row; raises ``ValueError`` if its payload differs from its digest."""
    warc, http, payload = parse_record(gzip.decompress(data))
    kind, _, digest = warc.get("warc-payload-digest", "").partition(":")
    revisit = warc["warc-type"] == "revisit"
    if not revisit:
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        # Digests are of the payload as it was before it was cut up for transfer.
        if kind == "sha1" and digest != own and "transfer-encoding" not in http:
            raise ValueError(f"payload of {warc['warc-record-id']} in {archive} differs from its digest")
        digest = digest if kind == "sha1" else own
    length = http.get("content-length", "") if revisit else str(len(payload))
    return {
        "record_id": warc["warc-record-id"],
        "id": _page_number(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": _page_number(warc.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": int(length) if length.isdecimal() else None,
        "payload": None if revisit else payload,
    }


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, file = None, None
    rows, held = [], 0
    for batch in batches:
        for r in batch.to_pylist():
            if r["archive"] != opened:
                if file:
                    file.close()
                opened = r["archive"]
                store, path = store_of(opened)
                file = store.open_input_file(path)
            rows.append(_described(_read_range(file, r["start"], r["length"]), opened))
            held += len(rows[-1]["payload"] or b"")
            if held >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
        rows, held = [], 0
    if file:
        file.close()


RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, read by range and checked by its digest.

    ``archives`` has the columns ``archive`` (path) and ``bytes`` (file size). The result
    has ``record_id, id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload``; a revisit's payload is null, its size and digest are those of the full
    payload. ``id`` and ``refers_to`` are page ids, null in archives that other tools
    wrote. An empty list gives an empty result.
    """
    return archive_index(archives).mapInArrow(
        _records,
        "record_id string, id bigint, url string, record_type string, refers_to bigint, "
        "payload_digest string, payload_bytes bigint, payload binary",
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
