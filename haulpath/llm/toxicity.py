"""Toxicity by a weighted lexicon, found in folded text in one pass.

Folding undoes disguises: look-alike letters, accents and digits used as
letters.  The lexicon is learned from labelled documents: beginnings of words
and whole words that toxic texts use far more often.  Longer terms that extend
one of them but belong to clean texts are exceptions, inside which nothing
counts; so are phrases of two or three words around such a term.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.llm.storage import written
from haulpath.llm.workers import kept

#: Labelled documents of each class that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 10_000

#: Lengths of word beginnings that can become terms; whole words can too.
STEMS = (4, 5, 6)

#: A term occurs in this share of the toxic training documents, but in at least so many ...
MIN_SHARE, MIN_DOCUMENTS = 0.01, 5
#: ... and its share among toxic documents is at least e^2 times that among clean ones.
MIN_WEIGHT = 2.0

#: Words in a phrase that can be an exception.
PHRASE_WORDS = (2, 3)

#: Greek and Cyrillic letters, and digits, each above the Latin letter it stands for.
_DISGUISES = (
    "абвгдеёзикмнорстухіјѕԁһαβγεικνορτυχ0134578",
    "abbrdeeeukmhopctyxijsdhabyeiknoptuxoieastb",
)


def _folding() -> dict[int, str]:
    """Letters by the plain letter they resemble, and signs by a space."""
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D6A4)):
        plain = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if plain.isascii() and plain.isalpha():
            table[c] = plain
    return table | {ord(a): b for a, b in zip(*_DISGUISES, strict=True)}


_TABLE = _folding()


def fold(text: str | None) -> str:
    """Folded words, each with one space before and after it."""
    return f" {' '.join((text or '').lower().translate(_TABLE).split())} "


def terms(folded: str) -> set[str]:
    """Distinct word beginnings and whole words, with the spaces that bound them."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for n in STEMS for w in words if len(w) >= n}


def phrases_around(folded: str, listed: Callable[[str], bool]) -> set[str]:
    """Distinct phrases, with the spaces that bound them, that hold a listed word."""
    words = folded.split()
    found = set()
    for at in [i for i, word in enumerate(words) if listed(word)]:
        for size in PHRASE_WORDS:
            for start in range(max(0, at - size + 1), min(at, len(words) - size) + 1):
                found.add(f" {' '.join(words[start : start + size])} ")
    return found


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    bias: float = 0.0

    def lists(self, word: str) -> bool:
        """Whether a folded word is a term or begins with one."""
        bounded = f" {word} "
        return any(bounded[:n] in self.weights for n in range(2, len(bounded) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    @staticmethod
    def density(folded: str, automaton: ahocorasick.Automaton) -> float:
        """Weight of the terms found, per hundred words, on a log scale."""
        if not len(automaton):
            return 0.0
        hits, spared = [], []
        for end, (length, weight) in automaton.iter(folded):
            (spared if weight is None else hits).append((end - length + 1, end, weight))
        if spared:
            hits = [h for h in hits if not any(s[0] <= h[0] and h[1] <= s[1] for s in spared)]
        return math.log1p(100 * sum(h[2] for h in hits) / max(20, folded.count(" ") - 1)) if hits else 0.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * density + self.bias))))


def least_documents(toxic: int) -> float:
    """In how many documents a term must occur."""
    return max(MIN_DOCUMENTS, MIN_SHARE * toxic)


def log_ratio(in_toxic: int, in_clean: int, toxic: int, clean: int) -> float:
    """How much more often toxic documents use something than clean ones."""
    return math.log((in_toxic + 0.5) / (toxic + 1)) - math.log((in_clean + 0.5) / (clean + 1))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int, phrases: tuple[str, ...] = ()) -> ToxicityModel:
    """The lexicon from (term, toxic documents, clean documents); the shortest term
    that is heavy enough stands for all that begin with it."""
    least = least_documents(toxic)
    weights: dict[str, float] = {}
    exceptions = [fold(p) for p in phrases]
    for term, in_toxic, in_clean in sorted(counts, key=lambda c: (len(c[0]), c[0])):
        weight = log_ratio(in_toxic, in_clean, toxic, clean)
        covered = any(term[:n] in weights for n in range(2, len(term)))
        if covered and weight < 0 and in_clean >= least:
            exceptions.append(term)
        elif not covered and weight >= MIN_WEIGHT and in_toxic >= least:
            weights[term] = weight
    return ToxicityModel(weights, exceptions)


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and bias of P(toxic | x), by Newton's method, for a corpus in which
    `share` of the documents is toxic."""
    if len(x) == 0 or y.min() == y.max():
        return 1.0, -4.0
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    design, at = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weight * (p - y)) / len(x) + 1e-4 * at
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design / len(x) + 1e-4 * np.eye(2)
        at -= np.linalg.solve(curve, slope)
    return float(at[0]), float(at[1])


def learn(docs: DataFrame, labels: DataFrame, phrases: tuple[str, ...] = ()) -> ToxicityModel:
    """Learn from `labels` (`doc_id`, `toxic` 0 or 1) of texts in `docs`.

    Takes `TRAINING_DOCUMENTS` of each class at most, chosen by a hash of their
    id.  `phrases` are exceptions known beforehand.  Without labelled documents
    every score is low."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for c in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # twice TRAINING_DOCUMENTS rows at most
    sample = written(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic"), "toxicity-sample")

    def counted(find: Callable[[str], set[str]]) -> list[tuple[str, int, int]]:
        """What `find` gives for the folded texts, with its toxic and clean documents."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = (Counter(), Counter())
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    seen[toxic].update(find(fold(text)))
                names = list(seen[0] | seen[1])
                yield pa.RecordBatch.from_pydict({"term": names, "clean": [seen[0][t] for t in names], "toxic": [seen[1][t] for t in names]})

        sums = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        return [tuple(row) for row in sums.where(F.greatest("toxic", "clean") >= MIN_DOCUMENTS).collect()]

    sizes = Counter({r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()})
    model = choose_terms(counted(terms), sizes[1], sizes[0], phrases)
    listed = model.lists
    around = counted(lambda folded: phrases_around(folded, listed)) if model.weights else []
    model.exceptions += sorted(
        phrase for phrase, in_toxic, in_clean in around
        if in_clean >= least_documents(sizes[1]) and log_ratio(in_toxic, in_clean, sizes[1], sizes[0]) < 0
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.density(fold(text), automaton) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["x", "toxic"])

    points = sample.mapInArrow(measure, "x double, toxic int").toPandas()
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    model.slope, model.bias = fit_logistic(points["x"].to_numpy(), points["toxic"].to_numpy(), share)
    return model


def scores(text: Column, model: ToxicityModel) -> Column:
    """Score, from 0 to 1, of each whole text; a null or empty one gets that of a
    text without hits."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = kept(f"lexicon {model}", model.automaton)
        for batch in batches:
            yield pa.array([model.score(model.density(fold(t.as_py()), automaton)) for t in batch], pa.float64())

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
