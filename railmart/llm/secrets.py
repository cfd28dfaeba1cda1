"""Find credentials in texts: known patterns, and stretches of random-looking characters.

Known patterns are assignments to a password-like name, cloud access keys and long hexadecimal runs.
Besides, a window slides over every unbroken run of key characters. It keeps the count of each
character, and with it the Shannon entropy, up to date as one character enters and one leaves.
Windows above the limit of their character class form a span, unless the allow-list explains it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# Equal to the runs of hexadecimal digits that have 24 characters or more.
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Character classes, and the entropy in bits per character from which a window of one is suspicious.
CLASS_LIMITS = ((re.compile(r"[0-9A-F]+|[0-9a-f]+"), 3.0), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
# What looks random but is no secret: UUIDs, placeholders, alphabets, plain numbers, words and paths without digits.
ALLOWED = tuple(re.compile(p) for p in (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(example|placeholder|changeme|your[-_]).*",
    r"(?i).*(abcdefgh|0123456789).*", r"[0-9+/_=-]+", r"[A-Za-z+/_=-]+"))

# n log2(n); a character that enters is counted before the one that leaves.
_TERM = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_stretches(run: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy is at least ``limit``, as (start, end)."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(run, 1):
        now = counts.get(char, 0)
        total += _TERM[now + 1] - _TERM[now]
        counts[char] = now + 1
        if end > window:
            old = run[end - window - 1]
            now = counts[old]
            total += _TERM[now - 1] - _TERM[now]
            counts[old] = now - 1
        if end >= window and math.log2(window) - total / window >= limit - 1e-9:
            if spans and spans[-1][1] >= end - window:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
    return spans


def find_secrets(text: str, allowed: Iterable[re.Pattern] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, sorted by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    known = list(found)
    for run in CANDIDATE.finditer(text):
        if any(p.fullmatch(run[0]) for p in allowed):
            continue
        limit = next(limit for chars, limit in CLASS_LIMITS if chars.fullmatch(run[0]))
        for first, end in random_stretches(run[0], limit):
            first, end = first + run.start(), end + run.start()
            if not any(a < end and first < b for _, a, b in known):
                found.append(("entropy", first, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches):
    for batch in batches:
        found = [find_secrets(text or "") for text in batch.column(1).to_pylist()]
        base = [_joined(x for x in spans if x[0] != "entropy") for spans in found]
        columns = {f"n_{kind}": pa.array([sum(x[0] == kind for x in spans) for spans in found], pa.int64()) for kind in KINDS}
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), **columns,
            "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
            "spans": pa.array([_joined(x) for x in found], pa.string())})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, a count per kind, a checksum of the known-pattern spans, and all spans.

    A span reads kind:start:end, in code points with an exclusive end. A null text has no spans.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
