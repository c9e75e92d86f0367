"""Test secret scanning. All credentials in this module are fake test values."""

import base64
import bz2
import gzip
import hashlib
import lzma
import zlib
from urllib.parse import quote

import pytest
import zstandard

from stallbook.llm import decoding, queries
from stallbook.llm.secret_scan import OVERSIZED, find_secrets, scan_text
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.compare import to_multiset, collect_tuples

SECRET = 'password = "made-up.value"'
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def scan_matches(text, **options):
    return [
        (kind, text[start:end], path)
        for kind, start, end, path in scan_text(text, **options)
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("API_Key': 'abcdef'", [("assign", "API_Key': 'abcdef")]),
        ("token=short token=longer", [("assign", "token=longer")]),
        ("secret=token:abcdefgh", []),
        ("to\u212aen=abcdef pa\u017f\u017fwd=abcdef token\t=abcdef", []),
        (f"{ACCESS_KEY_ID[:-1]} x{ACCESS_KEY_ID}y", [("access", ACCESS_KEY_ID)]),
        (f"{HEX[:23]} {HEX.upper()}", []),
        (f"\U0001f642 token:{HEX}", [("assign", f"token:{HEX}"), ("hex", HEX)]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert scan_matches(text) == [(*finding, []) for finding in expected]


@pytest.mark.parametrize(
    "hidden, path",
    [
        (quote(SECRET[:-1]), ["url"]),
        (quote(quote(SECRET[:-1])), ["url"]),
        ("".join(f"\\u{ord(char):04x}" for char in ACCESS_KEY_ID), ["unicode"]),
        ("token&#61;&amp;quot;abcdef", ["html"]),
        ("\uff54oken\uff1dabc\u200bdef", ["fullwidth+invisible"]),
        (quote("\uff54oken=abcdef"), ["url", "utf8", "fullwidth"]),
        (b64(f"{ACCESS_KEY_ID}0"), ["base64"]),
        (b64(b64(quote("token = abcdefghijklm"))), ["base64", "base64", "url"]),
        (ACCESS_KEY_ID.encode().hex().upper(), ["hex"]),
    ],
)
def test_encoded_secret_maps_to_exact_source_span(hidden, path):
    findings = scan_matches(f"déjà %20 vu {hidden} !")
    assert [finding[1:] for finding in findings] == [(hidden, path)]


@pytest.mark.parametrize(
    "name, compress",
    [
        ("gzip", gzip.compress),
        ("zlib", zlib.compress),
        ("bzip2", bz2.compress),
        ("xz", lzma.compress),
        ("zstd", zstandard.compress),
    ],
)
def test_detects_compressed_secret_in_url_encoded_multiline_base64(name, compress):
    payload = base64.encodebytes(
        compress(f"{generate_text(1, 80)} {b64(SECRET)}".encode())
    )
    paths = [path for _, _, path in scan_matches(f"see ?data={quote(payload)} there")]
    assert ["url", "base64", name, "base64"] in paths


def test_detects_deeply_nested_base64_after_text_prefix():
    encoded = SECRET
    for _ in range(12):
        encoded = b64(encoded)
    assert [path for _, _, path in scan_matches(f"files/{encoded}")] == [
        ["base64"] * 12
    ]


def test_decoding_terminates_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        decoding, "_decompress", lambda _, data, limit: (bytes(data), 0)
    )
    assert len(list(decoding.decode_layers("\x1f\x8b\x08 again", 10**6))) == 2


def test_reports_decompression_bomb():
    bomb = b64(gzip.compress(b" " * 10**6))
    assert [kind for kind, _, _ in scan_matches(bomb, max_unpacked_bytes=1000)] == [
        OVERSIZED
    ]


def test_scans_edge_case_rows_without_truncation(spark):
    long_text = generate_text(6, 100_000)
    results = find_secrets(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (50, f"{long_text} {ACCESS_KEY_ID}")]
        )
    ).collect()
    only_hex_digits = "a" * 3000
    expected = [
        (doc_id, (0,) if text == only_hex_digits else ())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected.append((50, (len(long_text) + 1,)))
    assert to_multiset(
        (i, tuple(f.start for f in findings)) for i, findings in results
    ) == to_multiset(expected)


def test_report_counts_plaintext_secrets_and_lists_all_findings(spark, tmp_path):
    rows = [(1, f"apikey={HEX} token%3Dabcdef"), (2, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plaintext_findings = "assign:0:39,hex:7:39"
    assert sorted(collect_tuples(queries.secret_findings(spark, str(tmp_path)))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(plaintext_findings.encode()).hexdigest(),
            f"{plaintext_findings},assign:40:54",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
