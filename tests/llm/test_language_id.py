"""Language models against plain counting, and predictions on texts they have not seen.

Languages and texts are made up for the tests.
"""

import math
import os
import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from coldtrace.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string, score double, places string"
SYLLABLES = {"aa": "ka to mi ru shé no".split(), "bb": "brund schtel gra ting ö wer".split(), "cc": "ли мо ста кра ву".split()}


def made_up_text(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(8)
    return [(k, made_up_text(lang, rng), lang, None, "x") for k, lang in enumerate(rng.choices(list(SYLLABLES), weights=(8, 3, 1), k=400))]


@pytest.fixture(scope="module")
def models(spark, labelled):
    return li.fit(spark.createDataFrame([*labelled, (9999, None, "aa", None, None), (9998, "no language", None, None, None)], SCHEMA))


def by_hand(words):
    """Probability of ``char`` after ``context`` by the textbook recursion over padded words."""
    counts = {li.ORDER: Counter()}
    for w in words:
        framed = " " * (li.ORDER - 1) + w + " "
        counts[li.ORDER].update(framed[k : k + li.ORDER] for k in range(len(w) + 1))
    for size in range(li.ORDER - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    after = {size: defaultdict(dict) for size in counts}
    for size, grams in counts.items():
        for g, n in grams.items():
            after[size][g[:-1]][g[-1]] = n

    def probability(context, char):
        size = len(context) + 1
        lower = probability(context[1:], char) if context else 1 / (len(counts[1]) + 1)
        seen = after[size].get(context)
        if not seen:
            return lower
        once, twice = (sum(n == k for n in counts[size].values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total = sum(seen.values())
        return max(0, seen.get(char, 0) - discount) / total + discount * len(seen) / total * lower

    return probability


def test_bits_equal_the_recursion_by_hand(spark):
    rng = random.Random(2)
    learned = [(k, made_up_text("aa", rng, 12), "aa", None, None) for k in range(15)]
    models = li.fit(spark.createDataFrame(learned, SCHEMA))
    probability = by_hand([w for r in learned for w in r[1].lower().split()])
    for text in ("kato rumi", "Xyz toka", "é", "ka ka 12 ka"):
        words = li.WORD.findall(text.lower())
        logs = [math.log2(probability((" " * (li.ORDER - 1) + w)[k : k + li.ORDER - 1], c)) for w in words for k, c in enumerate(w + " ")]
        assert models.bits([text])[0][0] == pytest.approx(-sum(logs) / len(logs), rel=1e-6)
    alphabet = {c for r in learned for c in r[1].lower()}
    assert sum(probability("  k", c) for c in alphabet) + probability("  k", "?") == pytest.approx(1)


def test_unseen_texts_get_their_language(spark, models):
    rng = random.Random(77)
    rows = [(k, made_up_text(lang, rng, 5), lang, None, None) for k, lang in enumerate([*SYLLABLES] * 40)]
    got = {r.doc_id: r for r in li.identify(spark.createDataFrame(rows, SCHEMA).repartition(3), models).collect()}
    assert len(got) == len(rows) and all(got[k].lang_pred == lang for k, _, lang, *_ in rows)
    assert all(0.5 < r.score <= 1 for r in got.values())


def test_texts_of_no_learned_language_are_rejected(models):
    (_, _, foreign), (_, _, own) = models.best(["xqzv wkx jjqp vvxz kqxw " * 5, made_up_text("aa", random.Random(5))])
    assert foreign and not own


def test_odd_texts_and_tables(spark, models):
    rows = [(1, None), (2, ""), (3, " 12 ½ _ ?!\n"), (None, "kato"), (5, "kato"), (5, "kato"), (6, "kato " * 500_000), (7, "к" * 50_000)]
    got = li.identify(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA), models).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (5, "aa"), (5, "aa"), (6, "aa"), (7, "cc")]
    empty = spark.createDataFrame([], SCHEMA)
    assert li.identify(empty, models).collect() == []
    assert {r.lang_pred for r in li.identify(spark.createDataFrame([(1, "kato", None, None, None)], SCHEMA), li.fit(empty)).collect()} == {"und"}


def test_forgetting_words_changes_no_result(models):
    texts = [made_up_text("bb", random.Random(k)) for k in range(20)]
    small = li.LanguageModels(dict(zip(models.languages, models.models, strict=True)), most_words=1)
    assert np.allclose([small.bits([t])[0] for t in texts], models.bits(texts))
