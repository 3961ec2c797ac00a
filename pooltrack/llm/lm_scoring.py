"""Language-model scores of documents, beside a plain word-frequency score.

A causal self-attention model reads subword ids and scores every document in
parallel. It learns from all training documents: its id frequencies and
classes come from counts of the whole corpus. Its weights get their first
values from a few documents. Then, in rounds, every task trains on the blocks
of its own documents, and the changes are averaged. Each block of the corpus
is trained on in one of the rounds.

The frequency score needs the counts of all words in the training documents.
Tasks hold the most frequent ones; the others, most of which occur once or
twice, are joined to the documents' remaining words by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pooltrack.llm.attention import BEFORE, STEP_RUNS, WIDTH, AttentionModel, Pace, blocks
from pooltrack.llm.bpe import SPLIT_PATTERN, in_parts, rank_file, read_ranks
from pooltrack.llm.shingles import finder, joined_word_hashes, most_common
from pooltrack.sources.tables import read_table, run_dir, table_writer

#: Documents that the weights start from, at most, and training steps on them.
SAMPLE_ROWS, STEPS = 2000, 600

#: Ids of each that these steps read; the rounds read whole documents.
SAMPLE_IDS = 4096

#: Rounds that share out all documents; every block is trained on in one of them.
ROUNDS = 3
#: Length of a step in the rounds; it shrinks from one to the next.
ROUND_RATE = 0.0015

#: Word counts held by every task, at most (16 bytes each).
HELD_WORDS = 500_000

#: Added to every word's count, also to that of one unseen word.
SMOOTHING = 0.1

#: For UTF-8 bytes, where A-Z are never a part of another character.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: White space before a word stays whole: looking ahead for its last character takes a quarter of the time to encode.
PIECES = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")


def subword_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def subword_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    lowered = (text or "").encode().translate(LOWER).decode()
    return np.array(encoding.encode_ordinary(lowered), np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each word, by hash, occurs in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batch.column(0) for batch in batches):
            values, counts = np.unique(joined_word_hashes(part.to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _subwords(spark: SparkSession, ranks: dict[bytes, int], packed: bool = False) -> Column:
    """Ids of each text, in two bytes each where the vocabulary allows it: ids take more memory than texts otherwise.

    Those can be ``packed`` as binary values, which Spark writes and reads whole and not id by id.
    """
    shared = spark.sparkContext.broadcast(ranks)
    short = max(ranks.values()) < 1 << 16
    packed = packed and short

    @F.arrow_udf("binary" if packed else "array<smallint>" if short else "array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = subword_encoding(shared.value)
        for batch in in_parts(batches):
            ids = [subword_ids(encoding, t.as_py()) for t in batch]
            if short:
                ids = [x.astype(np.uint16).view(np.int16) for x in ids]
            if packed:
                yield pa.array([x.tobytes() for x in ids], pa.binary())
            else:
                yield pa.array(ids, pa.list_(pa.int16() if short else pa.int32()))

    return encode.asNondeterministic()(F.col("text"))


def _ids(column: pa.Array) -> list[np.ndarray]:
    """Ids of each text; those of two bytes are unsigned."""
    if not pa.types.is_list(column.type):
        return [np.frombuffer(ids, np.uint16) for ids in column.to_pylist()]
    values = column.values.to_numpy()
    values = values.view(np.uint16) if values.dtype == np.int16 else values
    ends = column.offsets.to_numpy().tolist()
    return [values[start:end] for start, end in zip(ends, ends[1:])]


def _joined(column: pa.Array, end: int) -> np.ndarray:
    """Ids of all texts in a row, with an ``end`` around each."""
    texts = _ids(column)
    ends = np.cumsum([0, *map(len, texts)])
    return np.insert(np.concatenate([*texts, np.empty(0, np.int64)]), ends, end)


def id_counts(texts: DataFrame, end: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each id occurs in all ``texts`` (ids), and how often after each of the most frequent ones.

    Every text has one ``end``. The tables have a row per id of the
    vocabulary, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(end + 1, np.int64)
        for part in in_parts(batch.column(0) for batch in batches):
            found += np.bincount(_joined(part, end)[1:], minlength=end + 1)
        ids = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found[ids])], names=["id", "n"])

    counts = np.zeros(end + 1, np.int64)
    table = texts.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    rank = np.full(end + 1, BEFORE)
    rank[np.argsort(-counts, kind="stable")[:BEFORE]] = np.arange(min(BEFORE, end + 1))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((end + 1) * BEFORE, np.int64)
        for part in in_parts(batch.column(0) for batch in batches):
            read = _joined(part, end)
            ranks = rank[read[:-1]]
            frequent = np.flatnonzero(ranks < BEFORE)
            found += np.bincount(read[1:][frequent] * BEFORE + ranks[frequent], minlength=len(found))
        ids = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found[ids], pa.int64())], names=["id", "n"])

    before = np.zeros((end + 1) * BEFORE)
    table = texts.select("ids").mapInArrow(follow, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    before[table["id"].to_numpy()] = table["n"].to_numpy()
    return counts, before.reshape(-1, BEFORE)


def train_round(texts: DataFrame, model: AttentionModel, rate: float, number: int = 0, rounds: int = 1) -> None:
    """Every task trains ``model`` on its texts' blocks; the mean change is applied.

    With several ``rounds``, this one takes every text (doc_id, ids) whose turn is ``number``.

    A row of weights that a task did not change doesn't count in its mean.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    values = [f"v{i}" for i in range(WIDTH)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, waiting, held = shared.value.copy(), np.random.default_rng(number), [], 0
        pace = Pace(own)
        for part in in_parts(batch.column(0) for batch in batches):
            waiting.append(blocks(_ids(part), own.end))
            held += len(waiting[-1][0])
            if held >= STEP_RUNS:
                ready = [np.concatenate(parts) for parts in zip(*waiting)]
                order = rng.permutation(held)
                for at in range(0, held - STEP_RUNS + 1, STEP_RUNS):
                    pace.step(own, *(part[order[at:at + STEP_RUNS]] for part in ready), rate)
                rest = order[held - held % STEP_RUNS:]
                waiting, held = [[part[rest] for part in ready]], len(rest)
        if held:
            pace.step(own, *(np.concatenate(parts) for parts in zip(*waiting)), rate)
        change = own.weights() - shared.value.weights()
        rows = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(np.full(len(rows), pace.steps, np.int64)), *map(pa.array, change[rows].T.copy())],
            names=["at", "steps", *values])

    if rounds > 1:
        texts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number)
    mean = (texts.select("ids").mapInArrow(train, f"at int, steps bigint, {', '.join(f'{v} float' for v in values)}")
            .groupBy("at").agg(*((F.sum(F.col(v) * F.col("steps")) / F.sum("steps")).cast("float").alias(v) for v in values)).toArrow())
    if len(mean):
        model.change(mean["at"].to_numpy(), np.column_stack([mean[v].to_numpy() for v in values]))


def train_attention(texts: DataFrame, end: int, sample_rows: int = SAMPLE_ROWS, steps: int = STEPS) -> AttentionModel:
    """Fit on all ``texts`` (doc_id, ids); the first steps are on ``sample_rows`` of them, picked by a hash of their id."""
    counts, before = id_counts(texts, end)
    model = AttentionModel.start(counts, before)
    picked = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    packed = texts.schema["ids"].dataType == BinaryType()
    start = F.substring("ids", 1, 2 * SAMPLE_IDS) if packed else F.slice("ids", 1, SAMPLE_IDS)
    sample = texts.select("doc_id", start.alias("ids")).join(F.broadcast(picked), "doc_id").limit(sample_rows)
    first = _ids(sample.toArrow()["ids"].combine_chunks())
    if first:
        model.train(first, steps)
        for number in range(ROUNDS):
            train_round(texts, model, ROUND_RATE / (number + 1), number, ROUNDS)
    return model


SCORES = "struct<words: bigint, held: bigint, held_score: double, rare: array<bigint>, score: double>"


def _score_column(spark: SparkSession, model: AttentionModel, held: tuple[np.ndarray, np.ndarray]) -> Column:
    shared = spark.sparkContext.broadcast((model, held))

    @F.arrow_udf(SCORES)
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model, held = shared.value
        find = finder(*held)
        for batch, ids in ((t, i) for texts, ids in batches for t, i in zip(in_parts([texts]), in_parts([ids]))):
            values, owner = joined_word_hashes(batch.to_pylist())
            values = values.view(np.int64)
            found = find(values)
            known = found > 0
            count = lambda rows, weights=None: np.bincount(rows, weights, len(batch))
            rare = np.cumsum([0, *count(owner[~known])])
            scores = [model.log10_probability(_ids(ids.slice(at, 64))) for at in range(0, len(ids), 64)]
            yield pa.StructArray.from_arrays(
                [pa.array(count(owner), pa.int64()), pa.array(count(owner[known]), pa.int64()),
                 pa.array(count(owner[known], np.log10(found[known] + SMOOTHING)), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(values[~known])),
                 pa.array(np.concatenate(scores), pa.float64())],
                names=["words", "held", "held_score", "rare", "score"])

    return score.asNondeterministic()(F.col("text"), F.col("ids"))


def score_documents(docs: DataFrame, training: Column, path: str | None = None) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), learnt from rows where ``training`` holds.

    Gives n_tokens (words plus one end), n_known (those that occur in
    training), train_tokens, base_score (log10 of smoothed word frequencies)
    and score (the model's log10 probability of the lower-cased text). Null
    texts are scored like empty ones: one end.
    """
    spark, ranks = docs.sparkSession, read_ranks(path or rank_file())
    keep = table_writer(spark, run_dir(spark, "lm_scoring"))
    docs = keep(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learnt"), _subwords(spark, ranks, packed=True).alias("ids")))
    learnt = docs.where("learnt")
    counts = word_counts(learnt).checkpoint()
    totals = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    ends = learnt.count()
    tokens, distinct = totals.n + ends, totals.distinct + (ends > 0)
    held = most_common(counts, HELD_WORDS)
    model = train_attention(learnt, max(ranks.values()) + 1)

    scored = (docs.select("doc_id", _score_column(spark, model, held).alias("s"),
                          F.monotonically_increasing_id().alias("row")).select("doc_id", "row", "s.*").checkpoint())
    # Words that tasks did not hold: most are rare, some never occur in training.
    rest = (scored.select("row", F.explode("rare").alias("gram")).join(counts, "gram")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("sum")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    unseen = F.col("words") - F.col("held") - zero("found")
    floor = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (F.col("held") + zero("found") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("held_score") + zero("sum") + unseen * float(np.log10(SMOOTHING)) + float(np.log10(ends + SMOOTHING))
         - (F.col("words") + 1) * floor).alias("base_score"), "score")


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Both scores of every document, learnt from nine tenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scored = score_documents(read_table(spark, root, "documents"), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
