"""Converting ARC archives to WARC files, and reading WARC files back.

The conversion reads every archive twice. First it takes the digest of each
payload, so that captures with equal payloads meet across all archives by
digest alone. Then it writes each archive's captures as WARC records: the first
capture of a payload in full, later ones as revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arc import ArcRecord, read_arc
from clickmart.llm.storage import open_filesystem, stored
from clickmart.sources.sinks import fresh_output_dir

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_DATE = "19700101000000"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; all is payload if there is no header."""
    if content.startswith(b"HTTP/") and (end := content.find(b"\r\n\r\n")) >= 0:
        return content[: end + 4], content[end + 4 :]
    return b"", content


def http_field(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)[ \t]*\r?$", header)
    return found[1].decode("utf-8", "replace") if found else None


def warc_date(digits: str) -> str:
    """ISO time of an archive date; missing digits are filled up, and unreadable dates become 1970."""
    for candidate in (digits[:14] + _NO_DATE[len(digits[:14]) :], _NO_DATE):
        try:
            return datetime.strptime(candidate, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
    raise AssertionError("unreachable")


def record_id(archive: str, number: int) -> str:
    """The same id whenever a capture is converted, whichever executor does it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"


def place_in(header: bytes, name: str) -> int | None:
    """The whole number in an HTTP header field; None if there is none or it needs more than 64 bits."""
    value = http_field(header, name) or ""
    if not re.fullmatch(r"-?[0-9]{1,19}", value):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """The rows with exact places; beside a missing one, pandas would round large numbers."""
    frame = pd.DataFrame(rows, columns=columns, dtype=object)
    return frame.assign(place=pd.array(frame["place"].tolist(), "Int64"))


def warc_record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own, so readers can start at any record."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    head = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _converted(capture: ArcRecord, own: pd.Series) -> bytes:
    header, payload = split_http(capture.content)
    revisit = own["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if header else "resource",
        "WARC-Record-ID": own["record_id"],
        "WARC-Date": warc_date(capture.date),
        "WARC-Target-URI": capture.url,
        "WARC-IP-Address": capture.ip if re.fullmatch(r"[0-9a-fA-F.:]+", capture.ip) else None,
        "WARC-Payload-Digest": f"sha256:{own['payload_digest']}",
        "Payload-Length": len(payload),
        "WARC-Truncated": "length" if len(capture.content) < capture.declared else None,
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": own["refers_to"],
        "Content-Type": "application/http; msgtype=response" if header else capture.content_type,
    }
    return warc_record(fields, header if revisit else header + payload)


def convert_archives(
    archives: DataFrame, *, order_field: str, least_revisit: int = 100, folder: str | None = None
) -> DataFrame:
    """Write a WARC file for each ARC archive; returns their list: file, records.

    ``archives`` has a column file with the path of each archive, plain or
    gzipped. Of captures with equal HTTP payloads of at least ``least_revisit``
    bytes, the one with the smallest number in the HTTP header ``order_field``
    stays a full response (ties and captures without it: smallest record id);
    the others become revisits. Captures that aren't HTTP are never revisits.
    A task that is run again writes a file of a new name, and the list has only
    the finished ones. Archives are told apart by their whole path; a path given
    several times or as NULL is converted once or not at all. An empty list of
    archives gives an empty list of files.
    """
    archives = archives.select("file").where("file IS NOT NULL").distinct()
    folder = folder or fresh_output_dir(archives.sparkSession, "warc")
    tasks = max(1, archives.count())  # one archive each, as the list alone is too short to be spread

    def captures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["file"]:
                system, path = open_filesystem(archive)
                with system.open_input_file(path) as source:
                    rows = []
                    for capture in read_arc(source):
                        header, payload = split_http(capture.content)
                        rows.append(
                            (
                                archive,
                                capture.number,
                                record_id(archive, capture.number),
                                place_in(header, order_field),
                                hashlib.sha256(payload).hexdigest(),
                                len(payload) if header else -1,
                            )
                        )
                yield _frame(rows, ["archive", "number", "record_id", "place", "payload_digest", "payload_bytes"])

    spread = archives.select("file").repartitionByRange(tasks, "file")
    index = stored(
        spread.mapInPandas(
            captures,
            "archive string, number long, record_id string, place long, payload_digest string, payload_bytes long",
        ),
        "warc-index",
    )
    shared = (
        index.where(F.col("payload_bytes") >= least_revisit)
        .groupBy("payload_digest")
        .agg(F.min(F.struct(F.col("place").isNull(), "place", "record_id")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", F.col("first.record_id").alias("refers_to"))
    )
    revisits = (
        index.where(F.col("payload_bytes") >= least_revisit)
        .join(shared, "payload_digest")
        .where("record_id != refers_to")
        .select("record_id", "refers_to")
    )
    decided = index.join(revisits, "record_id", "left").select("archive", "number", "record_id", "payload_digest", "refers_to")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_filesystem(folder)
        for own in _by_archive(frames):
            archive = own["archive"].iloc[0]
            system.create_dir(root, recursive=True)
            target = f"{root}/{uuid.uuid4().hex}.warc.gz"
            source_system, path = open_filesystem(archive)
            with source_system.open_input_file(path) as source, system.open_output_stream(target, compression=None) as out:
                info = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(archive, -1), "WARC-Date": warc_date(""), "Content-Type": "application/warc-fields"}
                out.write(warc_record(info, f"source: {archive.rsplit('/', 1)[-1]}\r\n".encode()))
                for capture, (_, decision) in zip(read_arc(source), own.iterrows(), strict=True):
                    out.write(_converted(capture, decision))
            yield pd.DataFrame({"file": [target], "records": [len(own)]})

    return stored(
        decided.repartitionByRange(tasks, "archive")
        .sortWithinPartitions("archive", "number")
        .mapInPandas(write, "file string, records long"),
        "warc-list",
    )


def _by_archive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by archive into one frame for each archive."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        for archive, rows in frame.groupby("archive", sort=False):
            if waiting and waiting[0]["archive"].iloc[0] != archive:
                yield pd.concat(waiting)
                waiting = []
            waiting.append(rows)
    if waiting:
        yield pd.concat(waiting)


def read_warc(source: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an open gzipped file."""
    lines = io.BufferedReader(gzip.GzipFile(fileobj=source))
    while line := lines.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        yield fields, lines.read(int(fields["Content-Length"]))


def read_captures(files: DataFrame, *, order_field: str) -> DataFrame:
    """Every capture in WARC files.

    Columns: place (the number in the HTTP header ``order_field``), url,
    payload_bytes, payload_digest (both of the full payload, for revisits too),
    record_type and refers_to (the place of the response that a revisit repeats).
    The digest of every stored payload is checked against its record.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame["file"]:
                system, path = open_filesystem(file)
                rows = []
                with system.open_input_file(path) as source:
                    for fields, block in read_warc(source):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        header, payload = split_http(block)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        size = len(payload)
                        if fields["WARC-Type"] == "revisit":
                            size = int(fields["Payload-Length"])
                        elif hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{file}: {fields['WARC-Record-ID']} has a damaged payload")
                        own, first = fields["WARC-Record-ID"], fields.get("WARC-Refers-To")
                        place = place_in(header, order_field)
                        rows.append((own, first or own, place, fields["WARC-Target-URI"], size, digest, fields["WARC-Type"]))
                yield _frame(rows, ["record_id", "first_id", "place", "url", "payload_bytes", "payload_digest", "record_type"])

    schema = (
        "record_id string, first_id string, place long, url string, "
        "payload_bytes long, payload_digest string, record_type string"
    )
    spread = files.select("file").repartitionByRange(max(1, files.count()), "file")
    found = stored(spread.mapInPandas(read, schema), "warc-captures")
    # A full record refers to itself, so that no large group of rows lacks a key.
    firsts = found.select(F.col("record_id").alias("first_id"), F.col("place").alias("_first"))
    return found.join(firsts, "first_id").select(
        "place",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("_first")).alias("refers_to"),
    )
