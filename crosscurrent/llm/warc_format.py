"""Serializes and parses WARC 1.1 records and archives in the IIPC Zstandard format.

An archive starts with a skippable frame that contains its dictionary. Each record is a separate
Zstandard frame, which allows random access by offset.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 2**14

# A dictionary saves more space than it uses when it is at most this fraction of the sample size.
_DICTIONARY_SIZE_RATIO = 1 / 25
_MIN_DICTIONARY_BYTES = 1024


class CompressionConfig(NamedTuple):
    """Compression settings. Each task trains a dictionary on its first ``sample_bytes`` of records,
    and rolls over to a new archive when the current one reaches ``archive_bytes``."""

    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_bytes: int = 4 * 2**20
    archive_bytes: int = 32 * 2**20


class WarcRecord(NamedTuple):
    """A parsed record with the offset and compressed size of its frame in the archive."""

    fields: Mapping[str, str]
    payload: bytes
    offset: int
    stored_bytes: int


def record_id(page_id: int | None, digest: str) -> str:
    """Return a page's record id. It is deterministic, so a retried task writes the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit without payload for a duplicate of ``original``."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if original is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if original is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if original is None else record_id(original, digest),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(content)) + content


def _train_dictionary(
    samples: list[bytes], compression: CompressionConfig
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, repeating the samples if there are fewer than the required eight."""
    samples = [sample[: compression.dictionary_bytes] for sample in samples]
    size = min(
        compression.dictionary_bytes,
        int(sum(map(len, samples)) * _DICTIONARY_SIZE_RATIO),
    )
    training_samples = samples if len(samples) >= 8 else samples * 8
    size = max(size, _MIN_DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        size, training_samples, k=256, d=8, level=compression.level
    )


def pack_archives(
    records: Iterable[bytes], compression: CompressionConfig
) -> Iterator[bytes]:
    """Yield complete archives of ``records``, each ending in a skippable frame with a line feed."""
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while sampled_bytes < compression.sample_bytes and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    if not samples:
        return
    dictionary = _train_dictionary(samples, compression)
    dictionary_frame = _skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(samples, records))
    for first_frame in frames:
        archive = bytearray(dictionary_frame + first_frame)
        while len(archive) < compression.archive_bytes and (
            frame := next(frames, None)
        ):
            archive += frame
        archive += _skippable_frame(PADDING_MAGIC, b"\n")
        yield bytes(archive)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record")
    return fields, body[:length].partition(_BLANK_LINE)[2]


def unpack_archive(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of an archive, raising if it is truncated or fails a checksum."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start = offset
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic >> 4 == PADDING_MAGIC >> 4:
            offset += _FRAME_HEADER_BYTES + size
            if offset > len(archive):
                raise ValueError("The archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    archive[offset - size : offset]
                )
                decompressor = zstandard.ZstdDecompressor(dictionary)
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError("The archive ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk) - len(frame_decoder.unused_data)
        yield WarcRecord(*_parse_record(b"".join(parts)), start, offset - start)
