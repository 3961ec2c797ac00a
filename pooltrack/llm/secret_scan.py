"""Secret scans: credentials in text by pattern and by entropy.

Three patterns find assignments, access keys and long hexadecimal keys. A
sliding window then measures the Shannon entropy of every long token. The
window's character counts are updated as it moves, so a token costs one step
per character. Each character class has its own threshold, as random
hexadecimal text holds at most four bits per character and mixed text more.
Tokens on the allow-list, such as plain words and web addresses, are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.tables import read_table

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGNED_LENGTH = 8

#: Tokens long enough to hold a key.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: Least entropy in bits per character, by the characters that a window holds.
#: A random window of 20 characters has about 3.3 bits in hexadecimal and 4.0 in mixed text.
CLASSES = ((re.compile(r"[0-9]+"), 9.0),
           (re.compile(r"[0-9a-fA-F]+"), 3.0),
           (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.5),
           (re.compile(r".+"), 3.8))

#: Harmless long tokens: plain words, words joined by dashes or underscores, paths of words, rulers.
ALLOWED = (r"[A-Z]?[a-z]+|[A-Z]+", r"(?:[A-Za-z]+[-_/=+]+)+[A-Za-z]*", r"(?P<c>.)(?P=c)*",
           r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

SPANS = "array<struct<kind: string, first: int, last: int>>"


def threshold(window: str) -> float:
    return next(bits for kind, bits in CLASSES if kind.fullmatch(window))


def random_spans(token: str, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows whose entropy reaches their class's threshold."""
    weight = [0.0] + [n * log2(n) for n in range(1, width + 1)]
    counts: dict[str, int] = {}
    total, open_at, end = 0.0, None, 0
    for i, char in enumerate(token):
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n]
        counts[char] = n + 1
        if i >= width:
            gone = token[i - width]
            n = counts[gone]
            total += weight[n - 1] - weight[n]
            counts[gone] = n - 1
        start = i - width + 1
        if start >= 0 and log2(width) - total / width >= 3.0 \
                and log2(width) - total / width >= threshold(token[start:i + 1]):
            if open_at is not None and start > end:
                yield open_at, end
                open_at = None
            open_at, end = start if open_at is None else open_at, i + 1
    if open_at is not None:
        yield open_at, end


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(first, kind, last)`` of every secret, in order; kind counts in KINDS."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []
    for first, _, last in sorted(found):
        if known and first <= known[-1][1]:
            known[-1] = known[-1][0], max(last, known[-1][1])
        else:
            known.append((first, last))
    passed = 0
    for token in CANDIDATE.finditer(text):
        if allowed.fullmatch(token[0]):
            continue
        for first, last in random_spans(token[0]):
            at, last = first + token.start(), last + token.start()
            while passed < len(known) and known[passed][1] <= at:
                passed += 1
            ahead = passed
            while at < last:
                a, b = known[ahead] if ahead < len(known) else (last, last)
                if at < min(a, last):
                    found.append((at, 3, min(a, last)))
                at, ahead = max(at, b), ahead + 1
    return sorted(found)


def allow_list(patterns: tuple[str, ...]) -> str:
    return "|".join(f"(?:{p})" for p in patterns) or r"(?!)"


def secret_spans(text: str, allowed: tuple[str, ...] = ALLOWED):
    """Column of the secrets in a text column: kind and code-point span, end exclusive."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
    pattern = allow_list(allowed)

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        harmless = re.compile(pattern)
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "first": a, "last": b}
                             for a, k, b in find_secrets(value.as_py() or "", harmless)] for value in batch], kind)

    return scan.asNondeterministic()(F.col(text))


def with_secrets(docs: DataFrame, text: str = "text", found: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with an array column of secrets; null and empty texts have none.

    ``allowed`` holds patterns of whole tokens that the entropy scan leaves
    out. The three fixed patterns always report.
    """
    return docs.withColumn(found, secret_spans(text, allowed))


def redacted(text: str, found: list[tuple[int, int, int]], mark: str) -> str:
    """The text with each run of overlapping secrets replaced by ``mark``."""
    parts, at = [], 0
    for first, _, last in found:
        if first >= at:
            parts += [text[at:first], mark]
        at = max(at, last)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]",
                   allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``.

    Null texts stay null; texts without secrets stay as they are.
    """
    pattern = allow_list(allowed)

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        harmless = re.compile(pattern)
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array([t if not t or not (found := find_secrets(t, harmless)) else redacted(t, found, mark)
                            for t in texts], pa.string())

    return docs.withColumn(text, redact.asNondeterministic()(F.col(text)))


def _joined(spans):
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets by kind, their spans and a digest of the pattern ones, per document."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of_kind = {k: F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("long") for k in KINDS}
    return found.select(
        "doc_id",
        of_kind["assign"].alias("n_assign"),
        of_kind["access"].alias("n_access"),
        of_kind["hex"].alias("n_hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        of_kind["entropy"].alias("n_entropy"))
