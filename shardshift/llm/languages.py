"""Tell the language of whole texts: the language family first, then the language within it.

A text is the profile of its letter trigrams.  Linear support vector machines,
one for each pair, vote for a family; those for the pairs of languages within
the winning family then separate the closely related ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of languages by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro", "wa"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayo-polynesian": ("id", "jv", "mg", "ms", "tl"),
}

UNKNOWN = "und"

#: What a text needs for a profile.
LETTER = r"\p{L}"

#: Trigrams are hashed to this many places.
PLACES = 4096

#: ASCII capitals become small and what is no letter becomes a blank; other bytes stay.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text's trigrams and a constant; None for a text without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    words = text.encode("utf-8", "replace").translate(FOLDED).split()
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    seen = np.sqrt(np.bincount((grams * np.uint32(2654435769)) >> np.uint32(20), minlength=PLACES)).astype(np.float32)
    return np.append(seen / max(np.linalg.norm(seen), 1e-9), np.float32(0.3))


def separate(rows: np.ndarray, side: np.ndarray, cost: float = 10.0, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Weights of a linear support vector machine with ``side`` +1 or -1, by dual coordinate descent."""
    weights, pull = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    norms = (rows ** 2).sum(axis=1)
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            new = min(max(pull[i] - (side[i] * float(weights @ rows[i]) - 1) / norms[i], 0.0), cost)
            if new != pull[i]:
                weights += np.float32((new - pull[i]) * side[i]) * rows[i]
                pull[i] = new
    return weights


@dataclass
class PairwiseVote:
    """Picks one of ``names``, with a machine for each pair of them."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        names = sorted(set(labels))
        found = []
        for a, b in combinations(names, 2):
            mine = (labels == a) | (labels == b)
            found.append(separate(rows[mine], np.where(labels[mine] == a, 1.0, -1.0)))
        return cls(names, np.stack(found, axis=1) if found else np.zeros((rows.shape[1], 0), np.float32))

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner and its chance against the strongest other, from its margin."""
        votes, closest = np.zeros((len(rows), len(self.names))), np.full((len(rows), len(self.names)), np.inf)
        chances = 1 / (1 + np.exp(-4.0 * (rows @ self.weights)))
        for chance, (a, b) in zip(chances.T, combinations(range(len(self.names)), 2)):
            # a vote for the winner of each pair; the chance breaks ties
            votes[:, a] += (chance >= 0.5) + chance / 1e3
            votes[:, b] += (chance < 0.5) + (1 - chance) / 1e3
            closest[:, a] = np.minimum(closest[:, a], chance)
            closest[:, b] = np.minimum(closest[:, b], 1 - chance)
        best = votes.argmax(axis=1)
        return best, np.minimum(closest[np.arange(len(rows)), best], 1.0)


@dataclass
class LanguageModel:
    families: PairwiseVote
    members: dict[str, PairwiseVote]

    @classmethod
    def fit(cls, rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families = np.array([family_of(x) for x in languages], object)
        return cls(PairwiseVote.fit(rows, families),
                   {f: PairwiseVote.fit(rows[families == f], languages[families == f]) for f in sorted(set(families))})

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.pick(rows)
        names = np.empty(len(rows), object)
        for i in set(family.tolist()):
            mine = np.flatnonzero(family == i)
            vote = self.members[self.families.names[i]]
            best, chance = vote.pick(rows[mine])
            names[mine] = np.array(vote.names, object)[best]
            score[mine] *= chance
        return names, score


def learn_languages(docs: DataFrame, learn_from: str = "true", texts_per_language: int = 400, max_texts: int = 8000) -> LanguageModel | None:
    """Fit a model on about ``texts_per_language`` different texts of each value of ``lang``; None if there is none.

    The sample goes to the driver, 16 KB a text.  With so many languages that it
    would exceed ``max_texts``, each gives an equal share of those, ten at least.

    Rows need a text with a letter, a ``lang`` and the SQL condition
    ``learn_from``.  A language of fewer texts gives all of them, and copies
    count once.  Which are taken is decided by a hash of text and language, so
    reruns agree.
    """
    known = docs.filter(learn_from).filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", "text")
    place = F.xxhash64("lang", "text")
    counts = {r["lang"]: r["texts"] for r in known.select("lang", place.alias("place")).distinct().groupBy("lang").agg(F.count("*").alias("texts")).collect()}
    if not counts:
        return None
    wanted = min(texts_per_language, max(10, max_texts // len(counts)))
    share = F.element_at(F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, wanted / n)]), F.col("lang"))
    draw = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    schema = "lang string, place long, profile binary"

    def step(batches):
        for batch in batches:
            found = [profile(t) for t in batch["text"]]
            kept = [p is not None for p in found]
            yield pd.DataFrame({"lang": batch["lang"][kept], "place": batch["place"][kept], "profile": [p.astype(np.float32).tobytes() for p in found if p is not None]})

    drawn = known.filter(draw < share).distinct().select("lang", "text", place.alias("place"))
    # the fit depends on the order of its rows, which a shuffle does not keep
    sample = drawn.mapInPandas(step, schema).toPandas().sort_values(["lang", "place"])
    if sample.empty:
        return None
    rows = np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(len(sample), -1)
    return LanguageModel.fit(rows, sample["lang"].to_numpy(object))


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct ``lang_pred, score`` for each text; ``und`` and 0 if the text is NULL or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def tell(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts) if model else 0, 512):
            found = [profile(t) for t in texts[at:at + 512]]
            told = np.array([i for i, p in enumerate(found) if p is not None], int)
            if len(told):
                names[at + told], scores[at + told] = model.predict(np.stack([found[i] for i in told]))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return tell(text)


def tell_languages(docs: DataFrame, learn_from: str = "true") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs (doc_id, text, lang)``."""
    told = docs.select("doc_id", language_of(learn_languages(docs, learn_from), F.col("text")).alias("told"))
    return told.select("doc_id", "told.lang_pred", "told.score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the corpus names; columns unchanged.

    Where the corpus names no language, every text with a letter is kept.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(LETTER))
    return docs.filter(language_of(model, F.col("text"))["lang_pred"] != UNKNOWN)
