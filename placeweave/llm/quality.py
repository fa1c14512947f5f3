"""Scoring the quality of texts with an additive model over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.additive_model import AdditiveModel
from placeweave.llm.words import rolling, slices, split_words, text_bytes

FEATURES = (
    "words", "word_length", "word_length_spread", "capitals", "capitalised_words", "digits", "symbols",
    "stops", "closing_symbols", "lines", "distinct_words", "same_word_again", "repeated_phrases",
)
PHRASE = 5  # words
LETTER, CAPITAL, DIGIT, STOP, LINE, SYMBOL = 1, 2, 4, 8, 16, 32

KIND = np.zeros(256, np.uint8)
KIND[128:] = KIND[97:123] = LETTER
KIND[65:91] = LETTER | CAPITAL
KIND[48:58] = DIGIT
KIND[[44, 46]] = STOP
KIND[10] = LINE
KIND[[i for i in range(33, 127) if not KIND[i]]] = SYMBOL


def share_repeated(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the share of values that an earlier value of it equals."""
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    count = np.bincount(text, minlength=n_texts)
    return np.bincount(text[order][1:][again], minlength=n_texts) / np.maximum(count, 1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text. Null and empty texts have zeros."""
    buffer, offsets = text_bytes(column)
    words = split_words(column)
    n = len(column)
    text, hashes = words.text_of_word(), words.hashes()
    n_words = np.diff(words.bounds)
    per_word = np.maximum(n_words, 1)
    kind = KIND[buffer]

    def characters(wanted: int) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(kind & wanted != 0)])
        return running[offsets[1:]] - running[offsets[:-1]]

    letters = np.maximum(characters(LETTER), 1)
    size = np.maximum(np.diff(offsets), 1)
    length = (words.ends - words.starts).astype(np.float64)
    mean = np.bincount(text, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(text, length**2, n) / per_word - mean**2, 0))
    first, last = kind[words.starts], kind[words.ends - 1]
    phrases = rolling(hashes, PHRASE)
    whole = text[: len(phrases)] == text[PHRASE - 1 :] if len(phrases) else np.empty(0, bool)
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return np.stack([
        np.log1p(n_words), mean, spread, characters(CAPITAL) / letters,
        np.bincount(text, first & CAPITAL != 0, n) / per_word, characters(DIGIT) / size, characters(SYMBOL) / size,
        characters(STOP) / per_word, np.bincount(text, last & SYMBOL != 0, n) / per_word, characters(LINE) / per_word,
        1 - share_repeated(text, hashes, n), np.bincount(text[1:][again], minlength=n) / per_word,
        share_repeated(text[: len(phrases)][whole], phrases[whole], n),
    ], axis=1)


def _sliced_features(column: pa.Array) -> np.ndarray:
    parts = [text_features(p.column("text")) for p in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text")]
    return np.concatenate([np.empty((0, len(FEATURES))), *parts])


def _feature_lists(column: pa.Array) -> pa.Array:
    return pa.array(list(_sliced_features(column)), pa.list_(pa.float64()))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id, so their ids can be broadcast and their features fit on the
    driver at any corpus size. Labels that are null or name no document are
    ignored; a document with several labels counts once for each."""
    sample = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    features = F.arrow_udf(_feature_lists, "array<double>")
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", features("text").alias("features"))
        .limit(2 * max_rows)
        .toPandas().sort_values(["doc_id", "label"])
    )
    matrix = np.array(rows["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(matrix, rows["label"].to_numpy(np.float64))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's probability that ``text`` is good, from 0 to 1."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_sliced_features(texts)))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
