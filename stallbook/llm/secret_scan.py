"""Detect credentials in text, including those inside nested encodings.

The same patterns run on the original text and on every layer that :mod:`~stallbook.llm.decoding`
decodes from it. Matches are mapped back to character offsets in the original text.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame

from stallbook.llm import corpus
from stallbook.llm.decoding import decode_layers
from stallbook.llm.tasks import Columns, apply_text_udf
from stallbook.llm.texts import TextBlock

# Secret kind -> (pattern, capture group of the value, minimum value length).
DETECTORS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}

# The finding kind for a compressed stream that is too large to scan.
OVERSIZED = "oversized"

MAX_UNPACKED_BYTES = 64 << 20

_KINDS = [*DETECTORS, OVERSIZED]
_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: long, end: long, encodings: array<string>>>"


def find_secrets(
    docs: DataFrame, max_unpacked_bytes: int = MAX_UNPACKED_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, including duplicate rows.

    A finding is ``(kind, start, end, encodings)``. Offsets are in code points, and ``encodings``
    lists the layers from outermost to innermost (empty for a plaintext secret).
    Findings are ordered by start and then by kind. Null and empty texts have no findings.

    Args:
        max_unpacked_bytes: The limit on total decompressed bytes per text. A stream that exceeds
            it is reported as an :data:`OVERSIZED` finding.
    """
    scanned = apply_text_udf(
        docs.sparkSession, partial(_scan_block, max_unpacked_bytes), _FINDINGS_SCHEMA
    )
    return docs.select(corpus.doc_id(), scanned["findings"].alias("findings"))


def scan_text(text: str, max_unpacked_bytes: int = MAX_UNPACKED_BYTES) -> list[tuple]:
    """Scan one text for secrets. If a span matches in several layers, report only the outermost."""
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer in decode_layers(text, max_unpacked_bytes):
        spans = (
            [(OVERSIZED, (0, 1))]
            if layer.text is None
            else _find_plaintext_secrets(layer.text)
        )
        for kind, span in spans:
            start, end, encodings = layer.trace(*span)
            findings.setdefault((start, _KINDS.index(kind), end), encodings)
    return [
        (_KINDS[kind], start, end, path)
        for (start, kind, end), path in sorted(findings.items())
    ]


def _find_plaintext_secrets(text: str) -> list[tuple[str, tuple[int, int]]]:
    return [
        (kind, match.span())
        for kind, (pattern, group, min_length) in DETECTORS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def _scan_block(max_unpacked_bytes: int, texts: TextBlock) -> Columns:
    return [
        [scan_text(text, max_unpacked_bytes) for text in texts.to_arrow().to_pylist()]
    ]
