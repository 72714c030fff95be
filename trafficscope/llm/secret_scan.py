"""Finds credentials in text: keyword automaton, anchored patterns, checksums.

An Aho-Corasick automaton finds the keywords that every credential format
contains; only at those places is the format's regular expression tried.
Hexadecimal keys have no keyword, so every 16th character is probed instead:
a run of 32 covers two neighbouring probes.  Formats with a built-in check
value (GitHub and npm tokens: a base-62 CRC-32; web tokens: a JSON header)
must also pass it.
"""

from __future__ import annotations

import base64
import json
import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in reporting order for spans that start together.
KINDS = ("assign", "access", "hex", "github", "npm", "slack", "stripe", "google", "jwt", "private_key")

_DIGITS62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_HEX_STEP = 16
_HEX_PROBE = re.compile(r"[0-9a-f]{2,}")
_HEX_RUN = re.compile(r"[0-9a-f]+")

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _crc_ends(token: str) -> bool:
    """The last six characters are the base-62 CRC-32 of those after the prefix."""
    body, check = token[token.index("_") + 1:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + _DIGITS62.index(c)
    return value == zlib.crc32(body.encode())


def _json_header(token: str) -> bool:
    head = token.split(".", 1)[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, TypeError, RecursionError):
        return False


def _formats() -> list[tuple[str, tuple[str, ...], re.Pattern, object]]:
    """Kind, keywords that start a match, pattern anchored there, and check of a match."""
    assign = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.IGNORECASE | re.ASCII)
    return [
        ("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"), assign, lambda m: len(m[1]) >= 8),
        ("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
         lambda m: _crc_ends(m[0])),
        ("npm", ("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: _crc_ends(m[0])),
        ("slack", ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"), re.compile(r"xox[abprs]-[A-Za-z0-9-]{20,}"), None),
        ("stripe", ("sk_live_", "rk_live_"), re.compile(r"[sr]k_live_[A-Za-z0-9]{24,}"), None),
        ("google", ("aiza",), re.compile(r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"), None),
        ("jwt", ("eyj",), re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
         lambda m: _json_header(m[0])),
        ("private_key", ("-----begin ",),
         re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"), None),
    ]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords, pattern, check in _formats():
        for word in keywords:
            found.add_word(word, (len(word), kind, pattern, check))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then kind.

    Matches of a kind never overlap: the leftmost goes first, and one that
    fails its length or checksum still uses up its characters.
    """
    spans, used = [], {}
    # One capital lower-cases to two characters; replaced, so positions hold.
    hits = _automaton().iter(text.replace("İ", "i").lower())
    for start, (kind, pattern, check) in sorted(
            ((last - size + 1, (kind, pattern, check)) for last, (size, kind, pattern, check) in hits),
            key=lambda hit: hit[0]):
        if start >= used.get(kind, 0) and (match := pattern.match(text, start)):
            used[kind] = match.end()
            if check is None or check(match):
                spans.append((kind, start, match.end()))
    done = 0
    for probe in _HEX_PROBE.finditer(text[::_HEX_STEP]):
        at = probe.start() * _HEX_STEP
        while at < probe.end() * _HEX_STEP:
            start = at
            while start > done and text[start - 1] in "0123456789abcdef":
                start -= 1
            done = _HEX_RUN.match(text, at).end()
            if done - start >= 32:
                spans.append(("hex", start, done))
            at = -(-done // _HEX_STEP) * _HEX_STEP
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as array<struct<kind, start, end>>; null text has none."""
    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")]
                         for t in texts], kind)

    return scan(text)


def scan_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """`docs` with a column of its secrets' spans (kind, start, end exclusive).

    Every row stays, repeated rows included; a null or empty text gets an
    empty array, and an existing column named `output` is replaced.  Texts of
    any length are read whole, one row at a time.
    """
    return docs.withColumn(output, secret_spans(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "<secret>") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mark`; other text, and null, is unchanged."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value, done, parts = value.as_py(), 0, []
            for _, start, end in find_secrets(value or ""):
                if end > done:
                    if start >= done:
                        parts += [value[done:start], mark]
                    done = end
            out.append(value if value is None or not parts else "".join([*parts, value[done:]]))
        return pa.array(out, pa.string())

    return docs.withColumn(text, redact(F.col(text)))
