"""Secrets in texts: credentials by pattern, encoded keys by their structure.

Assignments, access key ids and long hex strings are found by patterns.  A
longer base64 or hex string is decoded and reported only if its bytes parse: as
a private key (DER values whose nested lengths fit exactly, or the OpenSSH key
format) or as a signed token (a JSON header that names an algorithm, a JSON
body and a signature).
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.spans import Span, span_column, span_report

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "token", "key")

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Base64 of a JSON object begins with "e".
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[A-Za-z0-9_-]++={0,2}\.[A-Za-z0-9_-]++={0,2}\.[A-Za-z0-9_-]++")
# Line breaks within a key, also as they are written in JSON strings, with the
# indentation and the quote marks around them.
_BREAK = re.compile(r"""(?:(?:["'][\x20\t]*+)?(?:(?<=["'\x20\t])[+,\\])?[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t"'>]*+)++""")
# Keys begin with at least this many characters in a row, and may go on over several lines.
_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\n))[A-Za-z0-9+/_-]{60,}+={0,2}")
_MORE = re.compile(rf"(?:{_BREAK.pattern}[A-Za-z0-9+/]++={{0,2}})*+")
_HEX_BYTES = re.compile(r"(?:[0-9A-Fa-f]{2})+")
#: No encoded secret is shorter.
SHORTEST = 60
_SSH_KEY = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def decoded(text: str) -> bytes | None:
    """Bytes of a hex or base64 string (either alphabet, padding optional)."""
    text = _BREAK.sub("", text)
    try:
        if _HEX_BYTES.fullmatch(text):
            return bytes.fromhex(text)
        text = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """A DER sequence of a small version number and key material, or an OpenSSH key."""
    if data.startswith(_SSH_KEY):
        rest = data[len(_SSH_KEY):]
        return len(rest) > 4 and int.from_bytes(rest[:4], "big") <= len(rest) - 4
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = der_values(outer[0][1])
    return (bool(inner) and len(inner) >= 2 and inner[0][0] == _INTEGER and len(inner[0][1]) == 1
            and inner[1][0] in (_INTEGER, _OCTETS, _SEQUENCE)
            and (inner[1][0] != _SEQUENCE or der_values(inner[1][1]) is not None))


def is_signed_token(text: str) -> bool:
    """Header, body and signature joined by dots, the first two JSON objects."""
    parts = text.split(".")
    if len(parts) != 3 or not parts[2]:
        return False
    try:
        header, body = (json.loads(decoded(p) or b"") for p in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def key_size(data: bytes) -> int:
    """Length of the private key that ``data`` begins with, as its first bytes say; 0 if it begins with none."""
    if data.startswith(_SSH_KEY):
        at = len(_SSH_KEY)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        public, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        while public >= 0 and at < len(data):  # public keys, then the private ones
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            public -= 1
        return at
    if len(data) < 2 or data[0] != _SEQUENCE:
        return 0
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    size = int.from_bytes(data[2:2 + n], "big") if n else data[1]
    return 2 + n + size if data[2 + n:4 + n] == bytes([_INTEGER, 1]) else 0


def key_end(block: str) -> int | None:
    """Where the private key at the start of ``block`` ends; None if there is none.

    The key says how long it is, so lines that only follow it are left out.
    """
    letters = _BREAK.sub("", block)
    in_hex = _HEX_BYTES.match(letters)
    if in_hex and in_hex.end() >= SHORTEST:
        data = bytes.fromhex(in_hex[0])
        needed = 2 * key_size(data)
    else:
        whole = letters.partition("=")[0]
        data = decoded(whole[:len(whole) // 4 * 4]) or b""
        needed = -(-4 * key_size(data) // 3)
    if not needed:
        return None
    end, start, count = len(block), 0, 0
    for gap in _BREAK.finditer(block):
        count += gap.start() - start
        if count >= needed:
            end = gap.start()
            break
        start = gap.end()
    if not data.startswith(_SSH_KEY):
        data = decoded(block[:end]) or b""
    return end if is_private_key(data) else None


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Encoded private keys; only lines that begin like one are read on."""
    at = 0
    while first := _KEY.search(text, at):
        start, at = first.span()
        if key_size(decoded(first[0][:SHORTEST]) or b""):
            end = key_end(text[start:_MORE.match(text, at).end()])
            if end:
                at = start + end
                yield start, at


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets by pattern, and encoded keys and tokens by structure."""
    plain: list[Span] = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        plain += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    plain += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    plain += [("hex", *m.span()) for m in _HEX.finditer(text)]
    more: list[Span] = []
    if max(map(len, text.split()), default=0) >= SHORTEST:
        more += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
        more += [("key", *span) for span in private_keys(text)]
    return plain, more


def secrets(documents: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add the secrets found in ``text_col`` as a column of spans.

    Every row keeps its columns (one already named ``out_col`` is replaced);
    null and empty texts have no spans.
    """
    return documents.withColumn(out_col, span_column(F.col(text_col), find_secrets, KINDS))


def without_secrets(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret replaced by ``mark``; overlapping ones by one mark."""
    if not text:
        return text
    plain, more = find_secrets(text)
    out, done = [], 0
    for _, start, end in sorted(plain + more, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every secret in ``text_col`` replaced by a mark."""
    clean = F.arrow_udf(lambda texts: pa.array([without_secrets(t) for t in texts.to_pylist()], pa.string()), "string")
    return documents.withColumn(text_col, clean(F.col(text_col).cast("string")))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and places of secrets in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return span_report(secrets(documents), "doc_id", "secrets", PLAIN_KINDS)
