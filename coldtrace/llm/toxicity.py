"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word starts
that occur in toxic documents far more often than in clean ones are therefore
taken as evidence, and the evidence words of toxic documents as the labelled
tokens.  The random field learns from them how evidence, its neighbours and the
tag before make a word toxic.  Its forward-backward marginals give the spans,
and their sum gives the document's score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.chunks import groups
from coldtrace.session import materialize

WORD = re.compile(r"[^\W\d_]+")
STARTS = (4, 5, 6)
REACH = 4  # a stretch of text ends where no evidence follows within so many words
SAMPLE_DOCUMENTS = 20_000
SAMPLE_STRETCHES = 2_000
MOST_EVIDENCE = 50_000


def features(word: str) -> list[str]:
    """The word and its first letters, marked with a dash."""
    return [word, *(f"{word[:k]}-" for k in STARTS if len(word) > k)]


def stretches(words: list[str], evidence: dict[str, float], starts: set[str]) -> list[tuple[int, np.ndarray]]:
    """First word and evidence of every stretch of text around words with evidence."""
    found = [(i, s) for i, w in enumerate(words) if w[: STARTS[0]] in starts and (s := max(evidence.get(f, 0.0) for f in features(w)))]
    out: list[tuple[int, np.ndarray]] = []
    k = 0
    while k < len(found):
        last = k
        while last + 1 < len(found) and found[last + 1][0] - found[last][0] <= 2 * REACH:
            last += 1
        first, end = max(0, found[k][0] - REACH), min(len(words), found[last][0] + REACH + 1)
        row = np.zeros(end - first)
        for i, s in found[k : last + 1]:
            row[i - first] = s
        out.append((first, row))
        k = last + 1
    return out


def _inputs(row: np.ndarray) -> np.ndarray:
    """What the field sees of each word: a constant, its evidence, and its neighbours' evidence."""
    wide = np.concatenate(([0.0], row, [0.0]))
    return np.stack((np.ones(len(row)), row, np.maximum(wide[:-2], wide[2:])), axis=1)


def marginals(row: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Probability of the toxic tag for each word, and the expected number of toxic pairs.

    Forward-backward over two tags; the last weight scores a toxic word after a toxic word.
    """
    n = len(row)
    own = np.exp(np.clip(_inputs(row) @ weights[:3], -30, 30))
    pair = math.exp(weights[3])
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    a, b = 1.0, own[0]
    for t in range(n):
        if t:
            a, b = a + b, (a + b * pair) * own[t]
        total = a + b
        a, b = a / total, b / total
        forward[t] = a, b
    a = b = 1.0
    for t in range(n - 2, -1, -1):
        x = b * own[t + 1]
        a, b = a + x, a + x * pair
        total = a + b
        a, b = a / total, b / total
        backward[t] = a, b
    joint = forward * backward
    toxic = joint[:, 1] / joint.sum(axis=1)
    both = forward[:-1, 1] * pair * own[1:] * backward[1:, 1]
    rest = forward[:-1, 0] * (backward[1:, 0] + own[1:] * backward[1:, 1]) + forward[:-1, 1] * backward[1:, 0]
    return toxic, float((both / (both + rest)).sum())


def fit_field(rows: list[tuple[np.ndarray, np.ndarray]], steps: int = 60) -> np.ndarray:
    """Weights that best explain the tags: gradient ascent on the conditional likelihood."""
    weights, speed = np.array([-3.0, 0.5, 0.0, 0.0]), np.zeros(4)
    words = max(1, sum(len(r) for r, _ in rows))
    for _ in range(steps):
        slope = -0.001 * weights * words
        for row, tags in rows:
            toxic, pairs = marginals(row, weights)
            slope[:3] += (tags - toxic) @ _inputs(row)
            slope[3] += (tags[1:] * tags[:-1]).sum() - pairs
        speed = 0.8 * speed + slope / words
        weights = np.clip(weights + speed, -12, 12)
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope of a lightly regularised logistic curve (Newton's method)."""
    design, beta, keep = np.stack((np.ones(len(x)), x), axis=1), np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta = beta + np.linalg.solve((design.T * (p * (1 - p))) @ design + keep, design.T @ (y - p) - keep @ beta)
    return beta


@dataclass
class ToxicityModel:
    """Evidence of words and word starts, weights of the field, and the score curve."""

    evidence: dict[str, float]
    weights: np.ndarray
    curve: np.ndarray

    def __post_init__(self):
        self.starts = {f.rstrip("-")[: STARTS[0]] for f in self.evidence}

    def tagged(self, lower: str) -> tuple[float, list[int]]:
        """Expected number of toxic words in a lower-case text, and the places of those that are likely toxic."""
        total, places = 0.0, []
        for first, row in stretches(WORD.findall(lower), self.evidence, self.starts):
            toxic, _ = marginals(row, self.weights)
            total += float(toxic.sum())
            places += (first + np.flatnonzero(toxic >= 0.5)).tolist()
        return total, places

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """Score from 0 to 1 and the toxic words' first and past-the-end characters."""
        lower = text.lower()
        total, spans = self.tagged(lower)
        if spans:
            source = text if len(lower) == len(text) else lower
            places = [m.span() for m in WORD.finditer(source.lower())]
            spans = [places[i] for i in spans]
        z = float(self.curve @ (1.0, math.log1p(total)))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, z)))), spans


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, sample_stretches: int = SAMPLE_STRETCHES) -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1; rows with null are left out).
    At most ``sample`` of its rows are used, chosen by a hash of the id, so
    what the driver and the broadcast hold is bounded.  The random field learns
    from at most ``sample_stretches`` stretches of text around evidence, chosen
    by a hash; the score curve from the whole text of each document.  Without any
    toxic or any clean example every document scores the share of toxic labels.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = materialize(texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-documents")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, np.zeros(4), np.array([30.0 if n_toxic else -30.0, 0.0]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for some in groups(rows, lambda r: len(r[1]), 8_000_000):
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for toxic, text in some:
                seen[toxic == 1].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "clean": [seen[0][f] for f in names], "toxic": [seen[1][f] for f in names]})

    counts = known.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts, "toxicity-evidence")
    # Likelihood-ratio statistic of "this feature is as frequent in toxic documents as in clean ones".
    both, share = F.col("clean") + F.col("toxic"), n_toxic / (n_toxic + n_clean)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share)))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    strong = counts.select("feature", ratio.alias("ratio"), odds.alias("odds")).where((F.col("odds") > math.log(8)) & (F.col("ratio") > 1.25 * math.log(max(2, counts.count()))))
    evidence = {r["feature"]: r["odds"] for r in strong.orderBy(F.desc("ratio"), "feature").limit(MOST_EVIDENCE).collect()}
    starts = {f.rstrip("-")[: STARTS[0]] for f in evidence}

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if found := stretches(WORD.findall(text.lower()), evidence, starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([toxic] * len(found), pa.int32()), pa.array([zlib.crc32(text.encode())] * len(found), pa.int64()), pa.array([first for first, _ in found], pa.int64()), pa.array([row for _, row in found], pa.list_(pa.float64()))],
                        names=["toxic", "text", "first", "row"],
                    )

    around_evidence = known.mapInArrow(around, "toxic int, text long, first long, row array<double>")
    examples = around_evidence.orderBy(F.xxhash64("text", "first"), "text", "first", "toxic").limit(sample_stretches).collect()
    tagged = [(row, (row > 0) * float(r["toxic"] == 1)) for r in examples for row in [np.array(r["row"])]]
    model = ToxicityModel(evidence, fit_field(tagged) if tagged else np.zeros(4), np.zeros(2))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([model.tagged(t.lower())[0] for t in b.column(1).to_pylist()], pa.float64())], names=["toxic", "total"])

    totals = known.mapInArrow(add_up, "toxic int, total double").collect()
    model.curve = fit_logistic(np.log1p([r["total"] for r in totals]), np.array([float(r["toxic"] == 1) for r in totals]))
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``starts`` and ``ends`` of toxic words, one row per input row.

    Offsets are characters of the text.  A null text counts as empty.  Only the text is read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [model.score(t or "") for t in b.column(1).to_pylist()]
            spans = [pa.array([[s[k] for s in spans] for _, spans in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([s for s, _ in found], pa.float64()), *spans], names=["doc_id", "score", "starts", "ends"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, starts array<long>, ends array<long>")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score below ``threshold``."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([model.score(t or "")[0] < threshold for t in b.column(place).to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: one fold of ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
