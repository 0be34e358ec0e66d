"""Language of texts, from a Kneser-Ney character model of each language.

The models predict each letter of a word from the letters before it, up to
``ORDER - 1`` of them, and interpolate with shorter contexts.  Spark counts the
letter sequences of labelled texts and derives every probability with joins; the
results lie in sorted arrays of hashes, which the tasks search.  A text has the
language whose model needs the fewest bits a letter for it.  Labelled texts that
the models have not learned from tell how that number relates to certainty, and
how many bits are too many for any text of the language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.chunks import Numbers, groups
from coldtrace.session import materialize

ORDER = 4
SAMPLE_DOCUMENTS = 8_000
CALIBRATE = 0.2  # share of a language's sample that the models do not learn from
LEAST_TO_CALIBRATE = 20
TOO_FAR = 0.995  # share of a language's own texts that are not rejected
WORD = re.compile(r"[^\W\d_]+")
GAP = re.compile(r"[\W\d_]")
EDGE = " "
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def words_of(text: str | None, most: int = 1_000_000) -> Iterator[list[str]]:
    """The lower-case words of a text, those of a long one in several lists.

    A run of letters counts as a word if it holds a letter proper, not just
    numerals such as a half sign.
    """
    at, text = 0, text or ""
    while at < len(text):
        gap = GAP.search(text, at + most)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text[at:end].lower())
        at = end


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each place, from place ``ORDER - 1`` on."""
    out = np.full(len(codes) - ORDER + 1, order, dtype=np.uint64)
    for back in range(order):
        out += (codes[ORDER - 1 - back : len(codes) - back] + np.uint64(1)) * _FACTORS[back]
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _look_up(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted array ``known``, and which of them are in it."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class CharacterModel:
    """Log probabilities of letter sequences and of leaving a context, each in an array sorted by hash."""

    grams: np.ndarray
    gram_logs: np.ndarray
    contexts: np.ndarray
    context_logs: np.ndarray
    unseen: float

    def logs(self, grams: dict[int, np.ndarray], contexts: dict[int, np.ndarray]) -> np.ndarray:
        """Log probability of the character at each place.

        ``grams`` has, for each length, the hash of the sequence that ends there,
        ``contexts`` of the one that ends before it.
        """
        left = np.arange(len(grams[1]))
        out = np.zeros(len(left))
        for order in range(ORDER, 0, -1):
            at, found = _look_up(self.grams, grams[order][left])
            out[left[found]] += self.gram_logs[at[found]]
            left = left[~found]
            if order > 1 and len(left):
                at, known = _look_up(self.contexts, contexts[order - 1][left])
                out[left] += np.where(known, self.context_logs[at], 0.0)
        out[left] += self.unseen
        return out


class LanguageModels:
    """A character model for each language, and what their bits a letter mean.

    Scores of words are remembered, about ``most_words`` of them.
    """

    def __init__(self, models: dict[str, CharacterModel], most_words: int = 1_000_000):
        self.languages, self.models, self.most_words = list(models), list(models.values()), most_words
        self.sharpness, self.limits = 1.0, np.full(len(models), np.inf)
        self._forget()

    def _forget(self) -> None:
        self.places, self.scores = Numbers(), np.zeros((0, len(self.models) + 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("places", "scores")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _scored(self, words: list[str]) -> np.ndarray:
        """For each word its log probability under each model, and its number of characters with the end."""
        codes = _codes("".join(EDGE * (ORDER - 1) + w + EDGE for w in words))
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        # Places of the words' own characters and ends among those from ORDER - 1 on.
        places = np.arange(len(word)) + word * (ORDER - 1)
        grams = {k: _hashes(codes, k)[places] for k in range(1, ORDER + 1)}
        before = np.concatenate(([np.uint64(ord(EDGE))], codes[:-1]))
        contexts = {k: _hashes(before, k)[places] for k in range(1, ORDER)}
        out = np.stack([np.bincount(word, m.logs(grams, contexts), len(words)) for m in self.models] + [sizes], axis=1)
        out[[not any(map(str.isalpha, w)) for w in words]] = 0.0
        return out

    def bits(self, texts: list[str | None]) -> np.ndarray:
        """Bits a character that each model needs for each text; NaN for a text without letters."""
        if len(self.places) > self.most_words:
            self._forget()
        seen = [[np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)) for words in words_of(t)] for t in texts]
        if self.places.new:
            self.scores = np.concatenate((self.scores, self._scored(self.places.new)))
            self.places.new = []
        total = np.stack([sum((self.scores[ids].sum(axis=0) for ids in parts), np.zeros(len(self.models) + 1)) for parts in seen])
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(total[:, -1:] > 0, -total[:, :-1] / total[:, -1:] / np.log(2), np.nan)

    def best(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """For each text its language, how certain that is from 0 to 1, and whether no learned language fits."""
        if not self.models or not texts:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        out = []
        for bits in self.bits(texts):
            if np.isnan(bits[0]):
                out.append((UNKNOWN, 0.0, True))
                continue
            k = int(bits.argmin())
            out.append((self.languages[k], float(1 / np.exp(self.sharpness * (bits[k] - bits)).sum()), bool(bits[k] > self.limits[k])))
        return out


def _log_tables(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Interpolated Kneser-Ney estimates from counted sequences (lang, gram, n) of ``ORDER`` characters.

    The first table has the log probability of the last character of every
    sequence (lang, gram, log), the second what is left for characters not seen
    after a context (lang, gram, log); its empty context is for unknown characters.
    """
    counts = {ORDER: materialize(grams, "letter-sequences")}
    for size in range(ORDER - 1, 0, -1):
        # A shorter sequence counts in how many longer ones it occurs.
        shorter = counts[size + 1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        counts[size] = materialize(shorter, "letter-sequences")
    seen, left = [], []
    lower = counts[1].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("lower")).withColumn("rest", F.lit(""))
    for size in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = counts[size].groupBy("lang").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        split = counts[size].select("lang", "gram", "n", F.substring("gram", 1, size - 1).alias("context"), F.expr("substring(gram, 2)").alias("rest"))
        contexts = split.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).join(discount, "lang")
        contexts = contexts.select("lang", "context", "total", "discount", (F.col("discount") * F.col("kinds") / F.col("total")).alias("left"))
        p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("left") * F.col("lower")
        estimates = split.join(contexts, ["lang", "context"]).join(lower, ["lang", "rest"]).select("lang", "gram", p.alias("p"))
        estimates = materialize(estimates, "letter-probabilities")
        if size == 1:
            left.append(contexts.join(lower, "lang").select("lang", F.lit("").alias("gram"), F.log(F.col("left") * F.col("lower")).alias("log")))
        else:
            left.append(contexts.select("lang", F.col("context").alias("gram"), F.log("left").alias("log")))
        seen.append(estimates.select("lang", "gram", F.log("p").alias("log")))
        lower = estimates.select("lang", F.col("gram").alias("rest"), F.col("p").alias("lower"))
    join_all = lambda tables: tables[0] if len(tables) == 1 else tables[0].unionByName(join_all(tables[1:]))
    return join_all(seen), join_all(left)


def _arrays(rows: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each language the hashes of its sequences, sorted, and their logs."""
    out: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    langs, grams, logs = np.array(rows["lang"].to_pylist()), np.array(rows["gram"].to_pylist(), dtype=object), rows["log"].to_numpy()
    for lang in np.unique(langs):
        mine = np.flatnonzero(langs == lang)
        sizes = np.array([len(g) for g in grams[mine]])
        hashes = np.zeros(len(mine), dtype=np.uint64)
        for size in range(1, ORDER + 1):
            of_size = np.flatnonzero(sizes == size)
            if len(of_size):
                codes = _codes(EDGE * (ORDER - size) + (EDGE * (ORDER - size)).join(grams[mine[of_size]]))
                hashes[of_size] = _hashes(codes, size)[::ORDER]
        order = np.argsort(hashes)
        out[str(lang)] = hashes[order], logs[mine][order]
    return out


def fit(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModels:
    """Learn the languages of ``documents`` (doc_id, text, lang); rows with null text or lang are left out.

    About ``sample`` documents are used, chosen by a hash of doc_id, and at most
    the same number for each language.  So what the driver and the tasks hold of
    the models is bounded.  A fifth of each language's sample only calibrates the
    certainty and the limit beyond which a text is rejected; a language with few
    documents has no limit.
    """
    share = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    known = documents.where("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({})
    each = sample / len(sizes)
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    held = [lang for lang, n in sizes.items() if min(each, n) >= LEAST_TO_CALIBRATE]
    learned = ~F.col("lang").isin(held) | (share("calibrate") >= CALIBRATE)
    chosen = materialize(known.where(share("sample") < rates[F.col("lang")]).select("lang", "text", learned.alias("learned")), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for some in groups(rows, lambda r: len(r[1]), 8_000_000):
            seen: Counter = Counter()
            for lang, text in some:
                for words in words_of(text):
                    seen.update((lang, w) for w in words)
            keep = [(*key, n) for key, n in seen.items() if any(map(str.isalpha, key[1]))]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in keep], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["lang", "word", "n"])

    words = chosen.where("learned").select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    framed = words.select("lang", "n", F.concat(F.lit(EDGE * (ORDER - 1)), "word", F.lit(EDGE)).alias("framed"), F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    grams = framed.groupBy("lang", F.expr(f"substring(framed, at, {ORDER})").alias("gram")).agg(F.sum("n").alias("n"))
    seen, left = (_arrays(t.toArrow()) for t in _log_tables(grams))
    models = {}
    for lang in sorted(seen):
        contexts, logs = left[lang]
        # The empty context has no hash: it comes first.
        models[lang] = CharacterModel(*seen[lang], contexts[1:], logs[1:], float(logs[0]))
    return _calibrated(LanguageModels(models), chosen.where("not learned"))


def _calibrated(models: LanguageModels, texts: DataFrame) -> LanguageModels:
    """Set the certainty and the limits by ``texts`` (lang, text) that the models have not learned from."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(list(models.bits(b.column(1).to_pylist())), pa.list_(pa.float64()))], names=["lang", "bits"])

    measured = [(models.languages.index(r["lang"]), np.array(r["bits"])) for r in texts.select("lang", "text").mapInArrow(measure, "lang string, bits array<double>").collect()]
    measured = [(k, bits) for k, bits in measured if not np.isnan(bits[0])]
    if measured:
        own, bits = np.array([k for k, _ in measured]), np.stack([b for _, b in measured])
        excess = bits - bits[np.arange(len(own)), own][:, None]
        # The sharpness under which the true languages are most likely.  One made-up text of the
        # second-best language keeps it finite when all texts are recognised.
        surprise = np.median(np.partition(excess, 1, axis=1)[:, 1]) if len(models.models) > 1 else 1.0
        models.sharpness = min(2.0 ** np.arange(-2, 9, 0.25), key=lambda s: np.logaddexp.reduce(-s * excess, axis=1).sum() + s * surprise)
        for k in set(own.tolist()):
            models.limits[k] = np.quantile(bits[own == k, k], TOO_FAR)
    return models


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``documents`` (doc_id, text).

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is null
    or has no letter.  ``score`` says how certain it is, from 0 to 1.  ``rejected``
    marks texts that need more bits than nearly all texts of that language, so
    they are probably in none that was learned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for some in groups(rows, lambda r: len(r[1] or "") + 1, 4_000_000):
            found = models.best([text for _, text in some])
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in some], pa.int64()), *(pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: one fold of ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
