"""Reading legacy ARC archives record by record.

An archive starts with a version block, whose last header line names the fields
of the record headers that follow: five in version 1, ten in version 2. Each
record is a header line, then exactly as many bytes as the header declares, and
a line break.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length".split(),
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}


@dataclass(frozen=True)
class ArcRecord:
    """One capture; ``content`` is shorter than ``declared`` if the archive breaks off."""

    number: int
    url: str
    ip: str
    date: str
    content_type: str
    declared: int
    content: bytes


def read_arc(source: io.RawIOBase) -> Iterator[ArcRecord]:
    """The captures of an open archive, plain or gzipped, without its version block.

    Raises ValueError where a header line doesn't fit the archive's version,
    as nothing after it could be read.
    """
    lines = io.BufferedReader(source)
    if lines.peek(2)[:2] == b"\x1f\x8b":
        lines = io.BufferedReader(gzip.GzipFile(fileobj=lines))
    fields, number = FIELDS["1"], 0  # the version block's own header has the fields of version 1
    while line := lines.readline():
        header = line.decode("utf-8", "replace").rstrip("\r\n")
        if not header:
            continue
        # Field values after the URL have no spaces, but badly written URLs do.
        values = header.rsplit(" ", len(fields) - 1)
        if header.startswith("filedesc:"):
            if not values[-1].isdigit():
                raise ValueError(f"bad version block: {header[:200]}")
            block = lines.read(int(values[-1])).decode("utf-8", "replace").split("\n")
            version = block[0].split(" ")[0]
            if version not in FIELDS:
                raise ValueError(f"unknown archive version {version[:20]}")
            fields = FIELDS[version]
            continue
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {number}: header doesn't fit the archive's version: {header[:200]}")
        named, declared = dict(zip(fields, values)), int(values[-1])
        yield ArcRecord(
            number,
            named["URL"],
            named["IP-address"],
            named["Archive-date"],
            named["Content-type"],
            declared,
            lines.read(declared),
        )
        number += 1
