"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic
text. A window of a few words that the toxic dictionary compresses better
is evidence of toxicity. How many windows of a document do so, and by how
many bytes, is turned into a probability by a logistic fit on labelled rows.

Toxic documents consist mostly of ordinary words. Both dictionaries
therefore share one part trained on common words, and only the other part
differs. It is trained on words that recur in toxic documents and hardly
occur elsewhere, or on less common ordinary words. Windows without toxic
words then compress to nearly the same length.

The dictionaries and the fit use a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.tables import read_table

#: Labelled documents used for training, at most, by label.
SAMPLE_ROWS = {0: 6000, 1: 1200}

WINDOW_WORDS, STEP_WORDS = 4, 2
LEVEL = 12
COMMON_BYTES, OWN_BYTES = 16384, 1024

#: A word of the toxic part occurs in at least this share of the toxic sample
#: and at most this share of the ordinary one.
TOXIC_SHARE, ORDINARY_SHARE = 0.025, 0.0005
#: Fewest documents behind any word of a dictionary.
FEWEST_DOCS = 3

#: Byte differences whose frequency among a document's windows is a feature.
GAINS = (1, 2, 3, 4)


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _dictionary(documents: list[set[str]], known: set[str], size: int) -> bytes:
    """Dictionary of the recurring segments in the documents' known words."""
    samples = [" " + " ".join(sorted(words & known)) + " " for words in documents]
    samples = [s.encode() for s in samples if len(s) > 12]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their text is the dictionary
        return b"".join(dict.fromkeys(samples))[:size]


@dataclass
class ToxicityModel:
    """Two raw dictionaries and the logistic fit; all of fixed size."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def compressors(self):
        """Functions from bytes to compressed bytes: ordinary and toxic."""
        made = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False).compress)
        return made

    def probability(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(_with_one(features) @ self.weights, -500, 500)))


def window_features(text: str | None, ordinary, toxic) -> list[float]:
    """Share of windows with each gain, the largest gains and how many there are."""
    words = words_of(text)
    gains = []
    for i in range(0, max(1, len(words) - WINDOW_WORDS + STEP_WORDS), STEP_WORDS):
        window = f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode()
        gains.append(len(ordinary(window)) - len(toxic(window)))
    gained = np.sort(np.array(gains))
    count = [float((gained >= g).sum()) for g in GAINS]
    return ([10 * c / len(gained) for c in count] + [np.log1p(c) for c in count]
            + [float(gained[-1]), float(gained[-3:].mean())])


def train_dictionaries(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """The two dictionaries from sample texts of either label."""
    plain, bad = [[set(words_of(t)) for t in texts] for texts in (ordinary, toxic)]
    in_plain, in_bad = [Counter(w for words in docs for w in words) for docs in (plain, bad)]
    often = max(FEWEST_DOCS, 0.01 * len(plain))
    common = {w for w, n in in_plain.items() if n >= often}
    rarer = {w for w, n in in_plain.items() if FEWEST_DOCS <= n < often}
    own = {w for w, n in in_bad.items() if n >= max(FEWEST_DOCS, TOXIC_SHARE * len(bad))
           and in_plain[w] <= ORDINARY_SHARE * len(plain)}
    shared = _dictionary(plain, common, COMMON_BYTES)
    return ToxicityModel(_dictionary(plain, rarer, OWN_BYTES).ljust(OWN_BYTES) + shared,
                         _dictionary(bad, own, OWN_BYTES).ljust(OWN_BYTES) + shared)


def _with_one(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def fit_logistic(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton steps."""
    x = _with_one(features)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def features_column(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = shared.value.compressors()
        for batch in batches:
            yield pa.array([window_features(t.as_py(), *compressors) for t in batch], pa.list_(pa.float64()))

    return measure.asNondeterministic()(F.col(text))


def score_column(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = shared.value.compressors()
        for batch in batches:
            features = np.array([window_features(t.as_py(), *compressors) for t in batch])
            yield pa.array(shared.value.probability(features) if len(batch) else [], pa.float64())

    return score.asNondeterministic()(F.col(text))


def train_model(docs: DataFrame, labels: DataFrame, sample_rows: dict[int, int] | None = None) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``sample_rows`` documents of each label are used, picked by a
    hash of their id. Each label counts as often as it occurs in ``labels``.
    Without documents of both labels, the model scores everything 0.
    """
    spark, bounds = docs.sparkSession, sample_rows or SAMPLE_ROWS
    picked = None
    for label, rows in bounds.items():
        part = labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(rows)
        picked = part if picked is None else picked.union(part)
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select("toxic", F.coalesce("text", F.lit("")).alias("text")).checkpoint())
    texts: dict[int, list[str]] = {label: [] for label in bounds}
    for row in sample.toLocalIterator():
        texts[row.toxic].append(row.text)
    if not all(texts.values()):
        return ToxicityModel(b" ", b" ")
    model = train_dictionaries(texts[0], texts[1])
    rows = sample.select("toxic", features_column(spark, model, "text").alias("features")).collect()
    known = np.array([r.toxic for r in rows])
    total = {r.toxic: r["count"] for r in labels.where(F.col("toxic").isin(list(bounds))).groupBy("toxic").count().collect()}
    weight = np.array([total[label] / len(texts[label]) for label in known])
    model.weights = fit_logistic(np.array([r.features for r in rows]), known, weight / weight.mean())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is toxic.

    Null and empty texts are scored as a document with one empty window.
    """
    return docs.withColumn(score, score_column(docs.sparkSession, model, text))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, from labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_model(docs, read_table(spark, root, "labels").where(_fold(5) != 0))
    return with_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents scored below ``limit``, unchanged."""
    scored = with_toxicity(docs, train_model(docs, labels), score="__toxicity")
    return scored.where(F.col("__toxicity") < limit).drop("__toxicity")
