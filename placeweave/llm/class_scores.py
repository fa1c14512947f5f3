"""Scoring texts with a class-based bigram model learned from the corpus.

Texts are read once, in chunks: each chunk stores its tokens as numbers into a
dictionary of its own. What the corpus knows about a word then travels once per
chunk instead of once per occurrence, and later passes only read numbers. The
vocabulary itself is never held whole by any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.word_classes import ALONE, ClassModel, best_between, exchange
from placeweave.llm.words import Words, slices, split_words
from placeweave.sources.tables import stored

END = 0  # stands for the end of a text among word hashes
CHUNK_TOKENS = 2_000_000
CLASSES = 64
CORE = 1024  # the most frequent words, whose bigrams shape the classes
FREQUENT = 1e-5  # the share of a chunk's tokens from which a word is counted for the core
NO_CLASS = -1

Batches = Iterator[pa.RecordBatch]
ENCODED = "chunk long, texts array<{key}>, learn array<boolean>, lengths binary, tokens binary, words array<long>, counts array<long>"


def lower_case(words: Words) -> Words:
    """``words`` with the letters A to Z in lower case."""
    capital = (words.buffer >= 65) & (words.buffer <= 90)
    return Words(words.buffer + capital * np.uint8(32), words.starts, words.ends, words.bounds)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of ``texts``, and each text's number of tokens:
    its words, and its end."""
    words = lower_case(split_words(texts))
    lengths = np.diff(words.bounds)
    return np.insert(words.hashes().view(np.int64), words.bounds[1:], END), (lengths + 1).astype(np.int32)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as their lowest bytes, then the next ones and so on: small
    numbers then compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<i4").ravel()


def encode(batches: Batches) -> Batches:
    """Number the tokens of (key, learn, text) rows, a chunk at a time; frequent
    words get small numbers."""
    held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
    number = TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        nonlocal number
        rows = pa.Table.from_batches([h[0] for h in held])
        lengths = np.concatenate([h[2] for h in held])
        learn = rows.column("learn").to_numpy()
        words, tokens, n = np.unique(np.concatenate([h[1] for h in held]), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        words, tokens = words[order], np.argsort(order)[tokens]
        counts = np.bincount(tokens[np.repeat(learn, lengths)], minlength=len(words))
        columns = {
            "chunk": number, "texts": rows.column("key").combine_chunks(), "learn": learn, "lengths": lengths.tobytes(),
            "tokens": packed(tokens), "words": words, "counts": counts,
        }
        number += 1
        held.clear()
        return one_row(columns)

    for batch in batches:
        for part in slices(batch, "text"):
            held.append((part.select(["key", "learn"]), *token_hashes(part.column("text"))))
            if sum(len(h[1]) for h in held) >= CHUNK_TOKENS:
                yield chunk()
    if held:
        yield chunk()


def one_row(columns: dict[str, object]) -> pa.RecordBatch:
    """A batch of one row; arrays become lists."""
    arrays = []
    for value in columns.values():
        if isinstance(value, np.ndarray):
            value = pa.array(value)
        if isinstance(value, pa.Array):
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
        else:
            arrays.append(pa.array([value]))
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def values(batch: pa.RecordBatch, column: str, row: int, kind: type = np.int32) -> np.ndarray:
    """A list, or a binary value read as numbers of ``kind``."""
    value = batch.column(column)[row]
    return np.frombuffer(value.as_buffer(), kind) if pa.types.is_binary(value.type) else value.values.to_numpy(zero_copy_only=False)


def learned(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The tokens of a chunk that are learned from. Every text closes with its
    end, so the token before a text's first one is always an end."""
    return unpacked(values(batch, "tokens", row, np.uint8))[np.repeat(values(batch, "learn", row), values(batch, "lengths", row))]


def previous(items: np.ndarray, first: int) -> np.ndarray:
    return np.concatenate([[first], items[:-1]]) if len(items) else items


def core_places(words: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Where each word stands in ``core``, -1 for others."""
    order = np.argsort(core)
    at = order[np.searchsorted(core, words, sorter=order).clip(max=len(core) - 1)]
    return np.where(core[at] == words, at, -1)


def core_bigrams(core: np.ndarray) -> Callable[[Batches], Batches]:
    """Count the bigrams whose words are both in ``core``."""

    def run(batches: Batches) -> Batches:
        size = len(core)
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                second = core_places(values(batch, "words", row), core)[learned(batch, row)]
                first = previous(second, 0)
                known = (first >= 0) & (second >= 0)
                total += np.bincount(first[known] * size + second[known], minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    return run


def fitting_classes(core: np.ndarray, own: np.ndarray, between: np.ndarray) -> Callable[[Batches], Batches]:
    """For each word of a chunk, how often each class fits best where it occurs.

    A word of ``core`` has its ``own`` class. Another fits the class that is
    likeliest ``between`` the nearest core words on both sides. Every word has
    one row with its ``place`` in the chunk's dictionary, also one that is not
    learned; rows for further classes have none."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                words, tokens = values(batch, "words", row), learned(batch, row)
                core_place = core_places(words, core)[tokens]
                classes = own[core_place]
                here = np.arange(len(tokens))
                before = np.maximum.accumulate(np.where(core_place >= 0, here, -1))
                after = np.minimum.accumulate(np.where(core_place >= 0, here, len(tokens))[::-1])[::-1]
                other = np.flatnonzero(core_place < 0)
                classes[other] = between[np.where(before[other] < 0, ALONE, own[core_place[before[other]]]), own[core_place[after[other]]]]
                found, n = np.unique(tokens.astype(np.int64) * CLASSES + classes, return_counts=True)
                unseen = np.setdiff1d(np.arange(len(words)), found // CLASSES)
                place = np.concatenate([found // CLASSES, unseen])
                more = previous(place, -1) == place
                yield pa.RecordBatch.from_arrays([
                    pa.array(words[place]), pa.array(np.concatenate([found % CLASSES, unseen * 0]).astype(np.int32)), pa.array(np.concatenate([n, unseen * 0])),
                    pa.repeat(batch.column("chunk")[row], len(place)), pa.array(np.where(more, -1, place).astype(np.int32)),
                ], names=["word", "class", "n", "of", "place"])

    return run


def vocabulary(fits: DataFrame) -> DataFrame:
    """Give every word of every chunk its count in the corpus and the class that
    fits it most often. Each word is marked as ``new`` in one chunk."""
    by_word = Window.partitionBy("word")
    number = F.row_number().over(by_word.orderBy("class", "of", "place"))
    fits = fits.repartition("word").withColumn("new", number == 1).withColumn("votes", F.sum("n").over(Window.partitionBy("word", "class")))
    best = F.max(F.struct("votes", (-F.col("class")).alias("class"))).over(by_word)
    words = fits.select("of", "place", "new", F.sum("n").over(by_word).alias("n"), (-best["class"]).alias("class"))
    return words.where("n > 0 and (place >= 0 or new)")


def with_vocabulary(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """Replace a chunk's dictionary by the words' counts and classes, and sum up
    its new words per class: tokens, words, and words seen once and twice."""
    place, n, own = (known.column(c).to_numpy() for c in ("place", "n", "class"))
    new = known.column("new").to_numpy()
    figures = [np.bincount(own[new], weight[new], CLASSES) for weight in (n, n > 0, n == 1, n == 2)]
    counts, classes = np.zeros(chunk.column("size")[0].as_py(), np.int64), np.full(chunk.column("size")[0].as_py(), NO_CLASS, np.int32)
    counts[place[place >= 0]], classes[place[place >= 0]] = n[place >= 0], own[place >= 0]
    added = {"counts": counts.tobytes(), "classes": classes.tobytes(), "figures": np.concatenate(figures).astype(np.int64).tolist()}
    kept = chunk.select(["texts", "learn", "lengths", "tokens"])
    for name, value in added.items():
        kept = kept.append_column(name, pa.array([value]))
    return kept


def class_bigrams(batches: Batches) -> Batches:
    """Count which class follows which."""
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            second = values(batch, "classes", row)[learned(batch, row)]
            total += np.bincount(previous(second, ALONE) * CLASSES + second, minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])


def counted(chunks: DataFrame, count: Callable[[Batches], Batches], size: int) -> np.ndarray:
    """Add up the pairs that ``count`` finds, as a matrix of ``size`` by ``size``."""
    pairs = chunks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return matrix.reshape(size, size)


def scores(model: ClassModel | None, tokens: int, types: int) -> Callable[[Batches], Batches]:
    """Score every text of the chunks with ``model``, and by word counts alone."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, text = values(batch, "lengths", row), unpacked(values(batch, "tokens", row, np.uint8))
                counts, classes = values(batch, "counts", row, np.int64), values(batch, "classes", row)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + 0.1) / (tokens + 0.1 * (types + 1)))[text]
                score = np.zeros(len(text))
                if model:
                    seen = np.flatnonzero(counts[text])
                    word = np.where(counts > 0, model.emission(np.maximum(counts, 1), classes), 0.0)
                    second = classes[text[seen]]
                    first, unknown = previous(second, ALONE), np.diff(seen, prepend=-1) - 1
                    score[seen] = word[text[seen]]
                    for gap in np.unique(unknown):
                        at = unknown == gap
                        score[seen[at]] += model.bridge(int(gap))[first[at], second[at]]
                yield pa.RecordBatch.from_arrays([
                    batch.column("texts")[row].values, batch.column("learn")[row].values, pa.array(lengths.astype(np.int64)),
                    pa.array(np.add.reduceat((counts[text] > 0).astype(np.int64), starts)), pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)),
                ], names=["key", "learn", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id") -> DataFrame:
    """Score all texts of ``docs`` with a model learned from the rows where
    ``learn`` is true.

    Tokens are the runs of characters other than ASCII white space, with A to Z
    in lower case, and one end per text. Returns ``key``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone) and ``score`` (log10
    probability by the class model). All words never seen count as one.

    A null text is an empty one, which has an end only. Repeated rows are
    learned and returned each time. If there is nothing to learn from, every
    score is 0. Words are told apart by 64-bit hashes: among a billion
    different words, one pair may be taken for the same."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    chunks = stored(rows.mapInArrow(encode, ENCODED.format(key=kind)), "chunks")

    least = (F.octet_length("tokens") / 4 * FREQUENT).alias("least")
    counts = chunks.select("words", "counts", least).select("least", F.inline(F.arrays_zip("words", "counts"))).where("counts > least and words != 0")
    frequent = counts.groupBy("words").agg(F.sum("counts").alias("n")).orderBy(F.desc("n"), "words").limit(CORE - 1)
    core = np.array([END, *[r.words for r in frequent.collect()]])
    pairs = counted(chunks, core_bigrams(core), len(core))
    own = exchange(pairs, CLASSES)
    of_class = np.eye(CLASSES)[own]
    between = best_between(of_class.T @ pairs @ of_class)

    fits = chunks.mapInArrow(fitting_classes(core, own, between), "word long, class int, n long, of long, place int")
    numbered = chunks.select("chunk", "texts", "learn", "lengths", "tokens", F.size("words").alias("size"))
    known = numbered.groupBy("chunk").cogroup(vocabulary(fits).groupBy("of")).applyInArrow(
        with_vocabulary, f"texts array<{kind}>, learn array<boolean>, lengths binary, tokens binary, counts binary, classes binary, figures array<long>"
    )
    known = stored(known, "known")
    figures = np.zeros(4 * CLASSES)
    for place, total in known.select(F.posexplode("figures")).groupBy("pos").agg(F.sum("col")).collect():
        figures[place] = total
    per_class, words, once, twice = figures.reshape(4, CLASSES)
    tokens, types = int(per_class.sum()), int(words.sum())
    model = None
    if tokens:
        model = ClassModel(counted(known, class_bigrams, CLASSES), words, (once.sum() + 0.5) / (once.sum() + 2 * twice.sum() + 1))
    scored = known.mapInArrow(scores(model, tokens, types), f"key {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("key").alias(key), F.col("learn").alias("learned"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
