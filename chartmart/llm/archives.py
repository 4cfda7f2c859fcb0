"""Web pages in WARC archives, with a global index of captures by URL and time."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.common import slices, stored
from chartmart.sources.files import file_system

CAPTURE = "url_key string, seconds bigint, page_id bigint, file string, offset bigint, size bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
#: Captures sorted together into one run.
RUN = 100_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = b"\r\n\r\n"
#: Records can be dated from the year 1 to 9999; times beyond get the nearest second.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def url_key(url: str) -> str:
    """The sort key of a URL: host parts from the last to the first, then the path; pages of a site stay together."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str, seconds: int, payload: bytes, digest: str, first: int | None) -> bytes:
    """One compressed record. A revisit keeps the head of the response, so the full payload's size, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    time = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=min(max(seconds, FIRST_SECOND), LAST_SECOND))
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {time.isoformat()}Z", f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + SUFFIX) + packer.flush()


def parse(packed: bytes) -> dict:
    """The content of one record, after a check of its sizes and of a response's digest."""
    whole = zlib.decompress(packed, wbits=31)
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: -len(SUFFIX)]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if len(block) != int(fields["Content-Length"]) or not revisit and (len(payload) != size or sha1(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To", "None>"))}


def _page(name: str) -> int | None:
    number = name.rpartition(":")[2][:-1]
    return None if number == "None" else int(number)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match, and the winner moves up.

    Taking the winner replays only the matches between its leaf and the root.
    """
    width = 1 << max(1, (len(runs) - 1).bit_length())
    sources = [iter(run) for run in runs] + [iter(())] * (width - len(runs))
    heads = [next(source, None) for source in sources]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] <= heads[b]

    losers, winners = [0] * width, [*[0] * width, *range(width)]
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + width) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, time: str | None = None, key: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write a WARC record for each page and return the captures in the global order of URL key, time and id.

    Of equal payloads of ``least_bytes`` or more, the page with the smallest id is the response; others revisit it.
    ``time`` names a column of capture times in seconds; without one, ids stand for the order of captures, and
    all records are dated 1970. Null pages have an empty payload, null URLs are empty. Rows that repeat the smallest id are responses
    too; a null id is never the smallest. Each task writes an archive and sorted runs of captures; a task that runs
    again writes a new archive, and captures name those of finished tasks. Other columns are left out.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(time) if time else F.col(key), F.lit(0)).cast("bigint").alias("seconds"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    responses = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first")),
                       folder, "responses")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        system, path = file_system(folder)
        system.create_dir(path)
        offset, run = 0, []
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in slices(batches, "html"):
                for row in batch.to_pylist():
                    payload = row["html"].encode()
                    first = None if row["first"] == row["page_id"] else row["first"]
                    packed = record(row["page_id"], row["url"], row["seconds"] if time else 0, payload, sha1(payload), first)
                    out.write(packed)
                    run.append((url_key(row["url"]), row["seconds"], row["page_id"], name, offset, len(packed)))
                    offset += len(packed)
                    if len(run) == RUN:
                        yield _run(run)
                        run = []
        if run:
            yield _run(run)

    runs = stored(rows.join(responses, "digest", "left").select("page_id", "url", "seconds", "html", "first")
                  .mapInArrow(write, CAPTURE + ", run string, nth int"), folder, "runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        names = [column.split()[0] for column in CAPTURE.split(", ")]
        table = pa.Table.from_batches(held).sort_by([("run", "ascending"), ("nth", "ascending")])
        sorted_runs: dict[str, list[tuple]] = {}
        for of, *capture in zip(*(table.column(name).to_pylist() for name in ["run", *names]), strict=True):
            sorted_runs.setdefault(of, []).append(_ordered(capture))
        merged = [capture[:2] + capture[3:] for capture in merge_runs(list(sorted_runs.values()))]
        for at in range(0, len(merged), 10_000):
            yield pa.RecordBatch.from_pydict({name: pa.array(values, table.schema.field(name).type) for name, values in
                                              zip(names, zip(*merged[at : at + 10_000], strict=True), strict=True)})

    return stored(runs.repartitionByRange("url_key", "seconds", F.xxhash64("page_id", "offset")).mapInArrow(merge, CAPTURE), folder, "captures")


def _ordered(capture: tuple | list) -> tuple:
    """A capture that compares by key, time and id, null ids last."""
    return (*capture[:2], capture[2] is None, *capture[2:])


def _run(captures: list[tuple]) -> pa.RecordBatch:
    captures = sorted(captures, key=lambda capture: (*capture[:2], capture[2] is None, capture[2] or 0, capture[4]))
    columns = list(zip(*captures, strict=True))
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([uuid.uuid4().hex] * len(captures)), pa.array(range(len(captures)), pa.int32())],
                                      names=[*(column.split()[0] for column in CAPTURE.split(", ")), "run", "nth"])


def read_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records that captures name, archive by archive: page, payload size and digest, type, page revisited."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    name, source = capture["file"], system.open_input_file(f"{path}/{capture['file']}")
                source.seek(capture["offset"])
                found.append(parse(source.read(capture["size"])))
            kinds = {"string": pa.string(), "bigint": pa.int64()}
            yield pa.RecordBatch.from_pydict({column: pa.array([row[column] for row in found], kinds[kind])
                                              for column, kind in (field.split() for field in RECORD.split(", "))})

    return captures.select("file", "offset", "size").repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
