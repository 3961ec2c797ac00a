"""Benchmark decontamination: find test passages inside training documents.

Every test item is cut into windows of 13 normalised words; an item with
fewer words is one window. The windows form a hash set that each task holds.
A training text is probed at every twelfth word pair only, since any window
of 13 words covers one of those pairs. Around a known pair the full windows
are looked up, so every reported hit is an exact match.

The set is broadcast in blocks of bounded size. Test sets above the bound
are scanned block by block, with a checkpoint between the passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.tables import read_table

WINDOW = 13

#: Windows in one broadcast block: about 100 MB in a Python worker.
BLOCK_WINDOWS = 400_000

#: A document is contaminated when at least one word in twenty is hit.
HIT_SHARE = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Lower-cases A-Z and blanks every other ASCII byte that is not a letter or digit.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

HITS = "struct<n_words: bigint, hits: array<struct<first: int, last: int>>, items: array<string>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class WindowSet:
    """Windows of test items by length, with the word pairs they hold."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.by_length: dict[int, tuple[dict[bytes, set[str]], set[tuple[bytes, bytes]]]] = {}
        for item, text in items:
            words = normal_words(text)
            if not words:
                continue
            length = min(window, len(words))
            windows, pairs = self.by_length.setdefault(length, ({}, set()))
            pairs.update(zip(words, words[1:]))
            for i in range(len(words) - length + 1):
                windows.setdefault(b" ".join(words[i:i + length]), set()).add(item)

    def scan(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of hit words, and the items whose windows occur."""
        hits: set[int] = set()
        items: set[str] = set()
        for length, (windows, pairs) in self.by_length.items():
            if length == 1:
                starts = {i for i, word in enumerate(words) if word in windows} if not windows.keys().isdisjoint(words) else set()
            else:
                step = length - 1
                probed = zip(words[::step], words[1::step])
                starts = {start for i, pair in enumerate(probed) if pair in pairs
                          for start in range(max(0, i * step + 2 - length), i * step + 1)}
            for start in starts:
                found = windows.get(b" ".join(words[start:start + length]))
                if found:
                    hits.update(range(start, start + length))
                    items |= found
        return hits, items


def word_spans(text: str, hits: set[int]) -> list[dict[str, int]]:
    """Code-point span of each hit word, end exclusive."""
    return [{"first": m.start(), "last": m.end()} for i, m in enumerate(WORD.finditer(text)) if i in hits]


def _scan_column(spark: SparkSession, text: str, items: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(WindowSet(items, window))

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        kind = pa.struct([("n_words", pa.int64()),
                          ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                          ("items", pa.list_(pa.string()))])
        for batch in batches:
            rows = []
            for value in batch:
                value = value.as_py() or ""
                words = normal_words(value)
                hits, found = known.scan(words)
                rows.append({"n_words": len(words), "hits": word_spans(value, hits) if hits else [],
                             "items": sorted(found)})
            yield pa.array(rows, kind)

    return scan.asNondeterministic()(F.col(text))


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The test items in lists of at most ``limit`` words in all (one item at least)."""
    block, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text)).distinct()
    for name, value in rows.toLocalIterator():
        words = len(normal_words(value))
        if block and size + words > limit:
            yield block
            block, size = [], 0
        block.append((name, value))
        size += words
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, share: int = HIT_SHARE,
                       block_windows: int = BLOCK_WINDOWS, found: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``found``:

    - ``n_words``: normalised words of the text (0 for null and empty texts)
    - ``hits``: code-point span of every word inside an occurring window
    - ``items``: ids of the test items with occurring windows, sorted as strings
    - ``contaminated``: whether hit words are at least one in ``share``

    An item without id counts under the id "". Items without words are
    ignored, and an empty test set hits nothing.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c != found]
    result, scanned = docs.select(*keep), None
    for block in _blocks(benchmark, item, item_text, block_windows):
        fresh = _scan_column(docs.sparkSession, text, block, window)
        if scanned is None:
            result = result.select(*keep, fresh.alias("__hits"))
        else:
            result = result.checkpoint().select(*keep, F.col("__hits").alias("__before"), fresh.alias("__now"))
            result = result.select(*keep, F.struct(
                F.col("__now.n_words").alias("n_words"),
                F.array_sort(F.array_union("__before.hits", "__now.hits")).alias("hits"),
                F.array_sort(F.array_union("__before.items", "__now.items")).alias("items")).alias("__hits"))
        scanned = True
    hit = F.size("__hits.hits")
    return result.select(*keep, F.struct(
        "__hits.n_words", "__hits.hits", "__hits.items",
        ((hit > 0) & (hit * share >= F.col("__hits.n_words"))).alias("contaminated")).alias(found))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    judged = find_contamination(docs, benchmark, text, found="__contamination")
    return judged.where(~F.col("__contamination.contaminated")).drop("__contamination")


def cut_hits(text: str, spans: str):
    """Column of the text without its hit spans: each becomes nothing, the rest stays."""
    kept = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, span: F.struct(
            F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, span["first"] - acc["at"])).alias("done"),
            span["last"].alias("at")))
    return F.when(F.size(spans) > 0, F.concat(
        kept["done"], F.substring(F.col(text), kept["at"] + 1, F.length(text)))).otherwise(F.col(text))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Hit words and matching test items of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        F.size("contamination.hits").cast("long").alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"),
        F.col("contamination.contaminated").alias("contaminated"))
