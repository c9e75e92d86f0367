"""Recursive decoding of escaped, encoded and compressed content embedded in text.

Every layer is a string. Decoded bytes are stored as Latin-1 characters (0 to 255), so the same
regexes can detect compressed streams and UTF-8 sequences in them. Each layer can map a span back to
the original text.
"""

from __future__ import annotations

import base64
import bz2
import html
import io
import lzma
import math
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import xxhash
import zstandard

Span = tuple[int, int]
SpanMap = Callable[[int, int], Span]

# Characters that can start an escape. The lookahead avoids trying every pattern at each position.
_ESCAPE_START = "[%\\\\&\xad\xc2-\xf4\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
_ESCAPES = re.compile(
    f"(?={_ESCAPE_START})(?:"
    r"(?P<url>%(?:25)*[0-9A-Fa-f]{2})"
    r"|(?P<unicode>\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5})"
    r"|(?P<backslash>\\[\"'/])"
    r"|(?P<html>&(?:amp;)*(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});)"
    "|(?P<utf8>[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})"
    "|(?P<invisible>[\xad\u200b-\u200d\u2060\ufeff])"
    "|(?P<fullwidth>[\uff01-\uff5e]))"
)
_UNESCAPERS: dict[str, Callable[[str], str]] = {
    "url": lambda escaped: chr(int(escaped[-2:], 16)),
    "unicode": lambda escaped: chr(int(escaped[2:], 16)),
    "backslash": lambda escaped: escaped[1],
    "html": lambda escaped: html.unescape(f"&{escaped[1:-1].rpartition(';')[2]};"),
    "utf8": lambda escaped: escaped.encode("latin-1").decode("utf-8", "replace"),
    "invisible": lambda escaped: "",
    "fullwidth": partial(unicodedata.normalize, "NFKC"),
}

# Standard or URL-safe alphabet. A line of at least 60 characters may wrap onto the next line.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{16,}}(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}+)*"
)
_HEX = re.compile("(?:[0-9A-Fa-f]{2}){12,}")
_BITS_PER_CHAR = {"base64": 6, "hex": 4}

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    "(?=[\x1fxB\xfd(])(?:(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01^\x9c\xda])"
    "|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\(\xb5/\xfd))"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}
_READABLE_TEXT = re.compile(
    "[\t\n\r -~]{12}|(?:\xef[\xbc\xbd].){4}|(?:[ -~]\xe2\x80.){2}", re.DOTALL
)


class DecodedLayer(NamedTuple):
    """A decoded text and its mapping to the parent layer.

    Attributes:
        text: The decoded text, or ``None`` if a compressed stream exceeded the size limit.
        to_parent: Maps a span of this text to its source span and encoding in the parent layer.
    """

    text: str | None
    parent: DecodedLayer | None = None
    to_parent: Callable[[int, int], tuple[int, int, str]] | None = None

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Map a span back to the original text and list its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            (start, end, encoding), layer = layer.to_parent(start, end), layer.parent
            encodings.insert(0, encoding)
        return start, end, encodings


def decode_layers(text: str, max_unpacked_bytes: int) -> Iterator[DecodedLayer]:
    """Yield the original text and then every nested layer, in breadth-first order.

    Layers are deduplicated by content and source span, which prevents cycles. Streams that would
    take the total decompressed size over ``max_unpacked_bytes`` are yielded with ``text=None``, so
    a decompression bomb is reported instead of exhausting the task's memory.
    """
    queue = deque([DecodedLayer(text)])
    seen = set()
    remaining_bytes = max_unpacked_bytes
    while queue:
        layer = queue.popleft()
        yield layer
        if layer.text is None:
            continue
        children = [*_decode_escapes(layer), *_decode_base64_and_hex(layer)]
        for stream, size in _decompress_streams(layer, remaining_bytes):
            children.append(stream)
            remaining_bytes -= size
        for child in children:
            content = child.text or " "
            digest = xxhash.xxh3_128_digest(content.encode("utf-8", "surrogatepass"))
            if (dedup_key := (digest, child.trace(0, len(content))[:2])) not in seen:
                seen.add(dedup_key)
                queue.append(child)


def _decode_escapes(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield the full text with escapes and obfuscated characters decoded, if it contains any."""
    edits, escape_types = [], []
    for match in _ESCAPES.finditer(layer.text):
        if (decoded := _UNESCAPERS[match.lastgroup](match[0])) != match[0]:
            edits.append((*match.span(), decoded))
            escape_types.append(match.lastgroup)
    if not edits:
        return
    text, to_source_span = _apply_edits(layer.text, edits)

    def to_parent(start: int, end: int) -> tuple[int, int, str]:
        start, end = to_source_span(start, end)
        types_in_span = escape_types[
            bisect_right(edits, (start,)) : bisect_right(edits, (end,))
        ]
        return start, end, "+".join(sorted(set(types_in_span))) or "beside an escape"

    yield DecodedLayer(text, layer, to_parent)


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> tuple[str, SpanMap]:
    """Apply sorted span replacements and return the new text with a mapping to source spans."""
    parts = []
    new_starts = []
    source_pos = 0
    output_len = 0
    for start, end, replacement in edits:
        parts += text[source_pos:start], replacement
        new_starts.append(output_len + start - source_pos)
        source_pos = end
        output_len = new_starts[-1] + len(replacement)

    def to_source_span(position: int) -> Span:
        edit_idx = bisect_right(new_starts, position) - 1
        if edit_idx < 0:
            return position, position + 1
        start, end, replacement = edits[edit_idx]
        offset = position - new_starts[edit_idx] - len(replacement)
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    parts.append(text[source_pos:])
    return "".join(parts), lambda start, end: (
        to_source_span(start)[0],
        to_source_span(end - 1)[1],
    )


def _decode_base64_and_hex(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield a layer for each base64 or hex run that decodes to readable text or compressed data."""
    for match in _BASE64.finditer(layer.text):
        newline_edits = [
            (*newline.span(), "") for newline in re.finditer(r"\r?\n", match[0])
        ]
        encoded, in_match = _apply_edits(match[0], newline_edits)
        # Base64 may directly follow other letters, so try all four alignments.
        candidates = [
            ("base64", skipped, _decode_base64(encoded[skipped:]))
            for skipped in range(4)
        ]
        candidates += [
            ("hex", run.start(), bytes.fromhex(run[0]))
            for run in _HEX.finditer(encoded)
        ]
        for encoding, skipped, content in candidates:
            text = content.decode("latin-1")
            if _READABLE_TEXT.search(text) or _COMPRESSION_MAGIC.search(text):
                to_parent = partial(
                    _to_encoded_span, encoding, match.start(), in_match, skipped
                )
                yield DecodedLayer(text, layer, to_parent)


def _decode_base64(encoded: str) -> bytes:
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "==")


def _to_encoded_span(
    encoding: str, first: int, in_match: SpanMap, skipped: int, start: int, end: int
) -> tuple[int, int, str]:
    bits = _BITS_PER_CHAR[encoding]
    start, end = in_match(
        skipped + 8 * start // bits, skipped + math.ceil(8 * end / bits)
    )
    return first + start, first + end, encoding


def _decompress_streams(
    layer: DecodedLayer, byte_budget: int
) -> Iterator[tuple[DecodedLayer, int]]:
    """Yield each decompressed layer and the number of bytes it consumed from the budget.

    Any span of a decompressed layer maps back to the entire compressed stream.
    """
    headers = list(_COMPRESSION_MAGIC.finditer(layer.text))
    data = memoryview(layer.text.encode("latin-1", "replace") if headers else b"")
    for match in headers:
        try:
            content, n_unused = _decompress(
                match.lastgroup, data[match.start() :], byte_budget + 1
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            continue
        source = match.start(), len(data) - n_unused, match.lastgroup
        text = content.decode("latin-1") if len(content) <= byte_budget else None
        consumed_bytes = min(len(content), byte_budget)
        byte_budget -= consumed_bytes
        yield DecodedLayer(
            text, layer, lambda *_, source=source: source
        ), consumed_bytes


def _decompress(encoding: str, data: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Return up to ``max_bytes`` of decompressed data and the count of known trailing bytes."""
    if encoding == "zstd":
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(data))
            .read(max_bytes),
            0,
        )
    decompressor = _DECOMPRESSORS[encoding]()
    return decompressor.decompress(data, max_bytes), len(decompressor.unused_data)
