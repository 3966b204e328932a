"""Language identification with string kernels.

Two texts are compared by the byte n-grams that both contain, whatever their
number (a blended-spectrum presence kernel over lengths 1 to 4, normalised by
the n-grams of each text).  A bounded sample of labelled texts supplies the
landmarks of a Nystroem approximation and the rows of one ridge regression per
language; texts are then scored by two matrix products per batch.

NULL texts and texts without a letter are ``und`` with score 0.  Without any
labelled text every document is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
LONGEST = 4
PORTION_CHARS = 1 << 21
# Digits and ASCII punctuation say nothing about a language: they count as spaces.
PLAIN = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """``columns`` maps n-gram buckets to matrix columns; the last column is for all other buckets."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _presence(texts: list[str], columns: np.ndarray, width: int) -> np.ndarray:
    """One row per text, with 1 in the column of each n-gram that it contains."""
    encoded = [x.lower().encode("utf-8", "replace") + b"    " for x in texts]
    letters = PLAIN[np.frombuffer(b"".join(encoded), np.uint8)]
    first = np.repeat(np.arange(len(texts), dtype=np.int64) * width, [len(x) for x in encoded])
    ends = np.cumsum([len(x) for x in encoded])
    # The last place takes what doesn't lie in one text.
    found = np.zeros(len(texts) * width + 1, np.float32)
    gram = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST + 1):
        gram = gram[:len(letters) - n + 1] * np.uint32(257) + letters[n - 1:] + np.uint32(n)
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(16)
        at = first[:len(bucket)] + columns[bucket]
        for back in range(1, n):
            at[ends[:-1] - back] = len(found) - 1
        found[at] = 1
    return found[:-1].reshape(len(texts), width)


def _kernel(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    known = found[:, :-1]
    size = np.sqrt(np.maximum(known.sum(axis=1), 1))
    return (known @ landmarks.T) / size[:, None]


def _sample(labelled: DataFrame, per_language: int, most: int) -> pd.DataFrame:
    """About ``per_language`` texts of each language and ``most`` in all, as bitmaps of their n-gram buckets."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "order": [], "grams": []})
    per_language = min(per_language, max(1, most // len(counts)))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    order = F.xxhash64("doc_id", "text")
    chosen = labelled.where(F.pmod(order, F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")])

    @F.pandas_udf("binary")
    def bitmap(texts: pd.Series) -> pd.Series:
        every = np.arange(BUCKETS)
        return pd.Series([np.packbits(_presence([x], every, BUCKETS)[0] > 0).tobytes() for x in texts])

    return chosen.select("lang", order.alias("order"), bitmap("text").alias("grams")).toPandas()


def fit_language_model(labelled: DataFrame, per_language: int = 300, landmarks: int = 24, ridge: float = 1e-2,
                       most_texts: int = 20_000, most_landmarks: int = 800) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows with a NULL text or language don't count.

    About ``per_language`` texts of each language are used, ``landmarks`` of
    them as Nystroem landmarks.  With many languages there are fewer of each, so that
    about ``most_texts`` and ``most_landmarks`` are used in all, one per language at
    least.  A text costs the driver 8 KB, however long it is.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = _sample(labelled, per_language, most_texts).sort_values(["lang", "order"], ignore_index=True)
    if rows.empty:
        return LanguageModel([], np.zeros(BUCKETS, np.int64), np.zeros((0, 1), np.float32), np.zeros((0, 0)))
    languages = sorted(rows["lang"].unique())
    packed = np.frombuffer(b"".join(rows["grams"]), np.uint8).reshape(len(rows), -1)
    landmarks = min(landmarks, max(1, most_landmarks // len(languages)))
    marks = np.unpackbits(packed[rows.groupby("lang").cumcount() < landmarks], axis=1)
    used = np.flatnonzero(marks.any(axis=0))
    columns = np.full(BUCKETS, len(used))
    columns[used] = np.arange(len(used))
    marks = marks[:, used].astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]

    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])

    def similar(part: np.ndarray) -> np.ndarray:
        known = np.unpackbits(part, axis=1)[:, used].astype(np.float32)
        return _kernel(np.pad(known, ((0, 0), (0, 1))), marks)

    features = np.vstack([similar(packed[k:k + 256]) for k in range(0, len(rows), 256)]) @ project
    target = (rows["lang"].to_numpy()[:, None] == np.array(languages, object)[None, :]).astype(float)
    # Every language weighs the same, however many texts it has.
    weight = (target / target.sum(axis=0)).sum(axis=1)[:, None] * len(rows) / len(languages)
    squares = features.T @ (features * weight) + ridge * len(rows) * np.eye(features.shape[1]) / features.shape[1]
    weights = project @ np.linalg.solve(squares, features.T @ (target * weight))
    return LanguageModel(languages, columns, marks, weights.astype(np.float32))


def _classify(texts: pd.Series, names: list[str], columns: np.ndarray, landmarks: np.ndarray,
              weights: np.ndarray) -> pd.DataFrame:
    languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    lettered = [i for i, x in enumerate(texts) if isinstance(x, str) and any(map(str.isalpha, x))]
    width = landmarks.shape[1] + 1
    start = 0
    while names and start < len(lettered):
        end, chars = start, 0
        while end < len(lettered) and end - start < 256 and (end == start or chars < PORTION_CHARS):
            chars += len(texts.iloc[lettered[end]])
            end += 1
        rows = lettered[start:end]
        found = _presence([texts.iloc[i] for i in rows], columns, width)
        outputs = _kernel(found, landmarks) @ weights
        best = outputs.argmax(axis=1)
        languages[rows] = np.array(names, object)[best]
        scores[rows] = np.clip(outputs[np.arange(len(rows)), best], 0, 1)
        start = end
    return pd.DataFrame({"lang": languages, "score": scores})


def language_of(model: LanguageModel, text: Column, df: DataFrame) -> Column:
    """A struct column (``lang``, ``score``) for the whole of each text."""
    shared = df.sparkSession.sparkContext.broadcast((model.languages, model.columns, model.landmarks, model.weights))

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return _classify(texts, *shared.value)

    return classify(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of these names."""
    found = docs.select("*", language_of(model, docs["text"], docs).alias("_language"))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def drop_unreadable(docs: DataFrame, model: LanguageModel, least_score: float = 0.25, sure_from: int = 200) -> DataFrame:
    """``docs`` without texts in no language or in none that the model knows, in the same columns.

    NULL texts and texts without a letter go, and so do texts of ``sure_from``
    characters or more whose score is below ``least_score``.  Shorter texts stay:
    they share too few n-grams with any other text for a low score to mean much.
    """
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = docs.select("*", language_of(model, docs["text"], docs).alias("_language"))
    known = (F.col("_language.score") >= least_score) | (F.length(docs["text"]) < sure_from)
    return found.where((F.col("_language.lang") != UNKNOWN) & known).drop("_language")
