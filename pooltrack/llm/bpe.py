"""Byte-level BPE encoding and decoding with a public rank file.

The pairs of many pre-tokens wait in one queue of buckets by merge rank.
Bitmaps mark the buckets in use, so the next one to merge is found with
find-first-set steps, whatever the queue's length. A merge leaves outdated
entries behind; they are skipped when they come up.

Short pre-tokens, which are nearly all, merge side by side at array speed.
Long ones have a bucket per rank and two levels of bitmaps: pre-tokens of a
million bytes take n log n time, where a repeated search for the lowest pair
would take n squared.

The rank file has a fixed vocabulary, so broadcasting it is safe.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Encodings of words and pre-tokens kept by each Python worker, and the longest kept.
CACHED_WORDS, CACHED_LENGTH = 600_000, 48

#: Long pre-tokens whose pairs wait in one queue (few enough for the processor's cache).
QUEUED = 3000
#: Short ones: the more there are, the more of them merge at once.
SHORT_QUEUED = 50_000

#: Texts whose ids a task holds at once.
PART_ROWS = 500


def in_parts(batches: Iterator[pa.Array], rows: int = PART_ROWS) -> Iterator[pa.Array]:
    """The batches' rows in order, a few at a time: what is derived from texts can take several times their memory."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pairs(ranks: dict[bytes, int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that makes a token, as left * size + right in ascending order, and that token's rank."""
    found = [(left * size + right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
             if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
    pairs, made = np.array(sorted([*found, (size * size, -1)]), np.int64).T
    return pairs, made.astype(np.int32)


class BytePairCodec:
    """Encodes text to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens, default=-1) + 1)], pa.binary())
        # A pre-token split again is itself, so words and pre-tokens can share their entries.
        self.known: dict[str, bytes] = {}
        self.letter_ids = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)])
        self.pair_ranks = np.array([self.ranks.get(bytes([i, j]), -1) for i in range(256) for j in range(256)])
        self.pairs, self.made = token_pairs(self.ranks, len(self.tokens) + 1)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in a row, and the end of each one's ids.

        ``buckets`` maps a rank to the start positions of its pairs, the
        leftmost on top. Bit ``low`` of ``leaves[high]`` marks the bucket of
        rank ``high * 256 + low``, and bit ``high`` of ``used`` marks a leaf
        with any bit set. ``after`` and ``before`` link the symbols; ``pair``
        holds the rank that a position has now, which tells outdated entries.
        ``edge`` marks where pre-tokens start, as no pair reaches over that.
        """
        text, ends = b"".join(pieces), np.cumsum([len(p) for p in pieces], dtype=np.int64)
        size, rank_of = len(text), self.ranks.get
        letters = np.frombuffer(text, np.uint8)
        ids = self.letter_ids[letters].tolist()
        ranks = np.full(size, -1)
        ranks[:-1] = self.pair_ranks[letters[:-1].astype(np.int64) << 8 | letters[1:]]
        ranks[ends - 1] = -1
        edge = bytearray(size + 1)
        after, before, pair = list(range(1, size + 1)), list(range(-1, size)), ranks.tolist()
        for end in (0, *ends.tolist()):
            edge[end], before[end] = 1, -1
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        found, starts = np.unique(ranks[order], return_index=True)
        order, starts = order.tolist(), [*starts.tolist(), len(order)]
        buckets = {rank: order[starts[k]:starts[k + 1]] for k, rank in enumerate(found.tolist())}
        leaves: dict[int, int] = {}
        for rank in buckets:
            leaves[rank >> 8] = leaves.get(rank >> 8, 0) | 1 << (rank & 255)
        used = sum(1 << high for high in leaves)
        while used:
            high = (used & -used).bit_length() - 1
            leaf = leaves[high]
            rank = lowest = high << 8 | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            while bucket and lowest == rank:
                i = heappop(bucket)
                if pair[i] != rank:
                    continue
                gone = after[i]
                after[i] = end = after[gone]
                ids[i], ids[gone] = rank, -1
                pair[gone] = pair[i] = -1
                left = before[i]
                if not edge[end]:
                    before[end] = i
                    pair[i] = rank_of(text[i:after[end]], -1)
                if left >= 0:
                    pair[left] = rank_of(text[left:end], -1)
                for at in (i, left):
                    if at >= 0 and (new := pair[at]) >= 0:
                        if new in buckets:
                            heappush(buckets[new], at)
                        else:
                            buckets[new] = [at]
                            leaves[new >> 8] = leaves.get(new >> 8, 0) | 1 << (new & 255)
                            used |= 1 << (new >> 8)
                        if new < lowest:
                            lowest = new
            if not bucket:
                del buckets[rank]
                leaves[high] ^= 1 << (rank & 255)
                if not leaves[high]:
                    used ^= 1 << high
        ids = np.array(ids, np.int32)
        return ids[ids >= 0], np.cumsum(ids >= 0)[ends - 1]

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge``, for many short pre-tokens at array speed.

        A bucket holds the pairs of 256 neighbouring ranks. Each pre-token in
        the lowest bucket merges its lowest pair, all of them at once, as
        pre-tokens don't touch each other. All links out of a pre-token lead
        to one place behind the last letter, whose symbol pairs with nothing.
        """
        sizes = np.array([len(p) for p in pieces], np.int64)
        letters, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes)
        size, none = len(letters), len(self.tokens)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ids = np.append(self.letter_ids[letters], none)
        after, before, pair = np.arange(1, size + 2), np.arange(-1, size), np.full(size + 1, -1)
        after[ends - 1] = before[ends - sizes] = size
        pair[:size - 1] = self.pair_ranks[letters[:-1].astype(np.int64) << 8 | letters[1:]]
        pair[ends - 1] = -1
        buckets: dict[int, list[np.ndarray]] = {}
        used = 0

        def wait(places: np.ndarray) -> int:
            """Put places into the buckets of their pairs; gives these buckets' bits."""
            high = pair[places] >> 8
            order = np.argsort(high.astype(np.int16 if none < 1 << 23 else np.int64), kind="stable")
            places, high = places[order], high[order]
            starts = np.flatnonzero(np.diff(high, prepend=-1)).tolist()
            found = high[starts].tolist()
            for bucket, start, end in zip(found, starts, [*starts[1:], len(high)]):
                buckets.setdefault(bucket, []).append(places[start:end])
            return sum(1 << bucket for bucket in found)

        def rank_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            wanted = left * (none + 1) + right
            where = np.searchsorted(self.pairs, wanted)
            return np.where(self.pairs[where] == wanted, self.made[where], -1)

        used |= wait(np.flatnonzero(pair >= 0))
        while used:
            high = (used & -used).bit_length() - 1
            used &= used - 1
            at = np.concatenate(buckets.pop(high))
            at = at[pair[at] >> 8 == high]
            at = np.sort((owner[at] << 8 | pair[at] & 255) * size + at) % size
            first = np.diff(owner[at], prepend=-1) > 0
            if not first.all():
                buckets[high] = [at[~first]]
                used |= 1 << high
                at = at[first]
            gone, left = after[at], before[at]
            end = after[gone]
            ids[at], ids[gone], pair[gone] = pair[at], -1, -1
            after[at], before[end] = end, at
            pair[at], pair[left] = rank_of(ids[at], ids[end]), rank_of(ids[left], ids[at])
            places = np.concatenate([at, left])
            used |= wait(places[pair[places] >= 0])
        kept = ids[:-1] >= 0
        return ids[:-1][kept].astype(np.int32), np.cumsum(kept)[ends - 1]

    def _learn(self, words: set[str]) -> None:
        """Put the ids of all ``words`` into ``known``."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in words - new}
        split = {word: [word] if one_piece(word) else self.split(word) for word in new}
        pieces = list(set(chain.from_iterable(split.values())) - self.known.keys())
        short, long = [], []
        for piece in pieces:
            code = piece.encode()
            rank = self.ranks.get(code)
            if rank is None:
                (short if len(code) <= CACHED_LENGTH else long).append((piece, code))
            else:
                self.known[piece] = pack("=i", rank)
        for merge, pairs, queued in ((self.merge_short, short, SHORT_QUEUED), (self.merge, long, QUEUED)):
            for at in range(0, len(pairs), queued):
                pieces, codes = zip(*pairs[at:at + queued])
                ids, ends = merge(codes)
                data, ends = ids.tobytes(), (ends * 4).tolist()
                self.known.update((piece, data[start:end]) for piece, start, end in zip(pieces, [0, *ends], ends))
        self.known.update((word, b"".join(map(self.known.__getitem__, parts))) for word, parts in split.items() if len(parts) != 1)

    def _words(self, text: str) -> list[str]:
        """Parts of a text that can be encoded separately.

        A space between two other characters always starts a pre-token, so
        such texts are cut there and words met before are looked up. Texts
        with white space in front of a space are split as a whole.
        """
        if WHITE_BEFORE_SPACE(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts. Their new words go through one queue together."""
        parts = [self._words(text) for text in texts]
        words = set().union(*parts)
        self._learn(words)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, part)), np.int32) for part in parts]
        for word in words:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return ids

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Bytes of the texts whose ids lie between consecutive ``ends``."""
        tokens = self.tokens.take(pa.array(ids, pa.int32()))
        _, offsets, data = tokens.buffers()
        starts = np.frombuffer(offsets, np.int32, len(ids) + 1) if len(ids) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(starts[ends]), data or pa.py_buffer(b"")])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.decode_all(ids, np.array([0, len(ids)]))[0].as_py()


def one_piece(word: str) -> bool:
    """Whether a word is sure to be one pre-token: plain letters, with or without a space before them."""
    return word.isascii() and (word.isalpha() or word[:1] == " " and word[1:].isalpha())


#: White space followed by a space, or a space at the very start.
WHITE_BEFORE_SPACE = re.compile(r"\s |\A ").search


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_column(spark: SparkSession, text: str, ranks: dict[bytes, int], decode: bool) -> Column:
    """Column of ``struct<ids: array<int>, decoded: binary>`` for a text column."""
    shared = spark.sparkContext.broadcast(BytePairCodec(ranks))

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        for batch in in_parts(batches):
            ids = codec.encode_all([text or "" for text in batch.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
            decoded = codec.decode_all(values.to_numpy(), ends) if decode else pa.nulls(len(ids), pa.binary())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), decoded], names=["ids", "decoded"])

    return encode.asNondeterministic()(F.col(text))


def with_token_ids(docs: DataFrame, text: str = "text", path: str | None = None,
                   ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text.

    With a column name in ``decoded``, the ids are decoded again into that
    column, so comparing it with the text proves the round trip. A null text
    is encoded like an empty one: no ids. Rows, their other columns and
    repeats are kept. Columns already named like the new ones are replaced.
    """
    codes = encode_column(docs.sparkSession, text, read_ranks(path or rank_file()), decoded is not None)
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (ids, decoded)]
    added = [F.col("__codes.ids").alias(ids)] + ([F.col("__codes.decoded").alias(decoded)] if decoded else [])
    return docs.select(*keep, codes.alias("__codes")).select(*keep, *added)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    coded = with_token_ids(read_table(spark, root, "documents").select("doc_id", "text"), decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
