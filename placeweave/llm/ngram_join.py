"""Joining texts whose word n-grams overlap, with Bayesian candidate pruning.

1. Texts with the same words are one class; one of them stands for all.
2. Each class gets a MinHash signature. Classes that agree in a band of
   values are candidates for each other.
3. Candidates are compared value by value. After every few values, the
   posterior probability that a pair reaches the threshold is worked out from
   the agreements so far, and pairs below ``tolerance`` drop. Each class is
   first compared with the leader of its band; only classes that drop out
   there are compared with the whole band.
4. Surviving pairs form clusters, and the texts of each cluster are compared
   exactly by their n-gram sets.

Large groups never become pairs of rows: they are compared as matrices, in
blocks, and give back counts and one edge per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.links import block_links, by_group, components, in_block_pairs, local_roots
from placeweave.llm.tables import content_key
from placeweave.llm.words import Words, mixed, powers, rolling, slices, split_words
from placeweave.sources.tables import stored

STEP = 8  # MinHash values between two looks at the posterior


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and the bounds of each text's. A text with fewer
    words than ``size`` has one n-gram of all its words; one without words has none."""
    hashes = words.hashes()
    grams, text = rolling(hashes, size), words.text_of_word()
    whole = text[: len(grams)] == text[size - 1 :] if len(grams) else np.empty(0, bool)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = [mixed(rolling(hashes[words.bounds[i] : words.bounds[i + 1]], counts[i]) + np.uint64(counts[i])) for i in short]
    values = np.concatenate([grams[whole], *extra])
    owner = np.concatenate([text[: len(grams)][whole], short])
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))


@lru_cache(maxsize=4)
def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return (random.integers(0, 2**32, (2, count), np.uint64) | np.uint64(1)).astype(np.uint32)


def signatures(grams: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values per text; texts without n-grams must be left out."""
    low, high = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, count), np.uint32)
    for i, (a, b) in enumerate(zip(*_factors(count))):
        out[:, i] = np.minimum.reduceat(low * a + high * b, bounds[:-1])
    return out


@lru_cache(maxsize=16)
def fewest_agreements(threshold: float, tolerance: float, count: int) -> np.ndarray:
    """For each number of compared values, how many must agree for the
    posterior probability of a similarity of at least ``threshold`` to be
    ``tolerance`` or more, from a flat prior."""
    grid = (np.arange(2000) + 0.5) / 2000
    out = np.zeros(count + 1, np.int64)
    for n in range(1, count + 1):
        agreed = np.arange(n + 1)[:, None]
        chance = agreed * np.log(grid) + (n - agreed) * np.log1p(-grid)
        weight = np.exp(chance - chance.max(axis=1, keepdims=True))
        posterior = weight[:, grid >= threshold].sum(axis=1) / weight.sum(axis=1)
        out[n] = int(np.argmax(posterior >= tolerance))
    return out


def survive(left: np.ndarray, right: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Whether each pair of signatures, row by row, is never pruned."""
    live, agreed = np.arange(len(left)), np.zeros(len(left), np.int64)
    for at in range(0, left.shape[1], STEP):
        agreed = agreed + (left[live, at : at + STEP] == right[live, at : at + STEP]).sum(axis=1)
        keep = agreed >= fewest[min(at + STEP, left.shape[1])]
        live, agreed = live[keep], agreed[keep]
    out = np.zeros(len(left), dtype=bool)
    out[live] = True
    return out


def unpacked(column: pa.Array, kind: type = np.uint32) -> np.ndarray:
    """Signatures of a binary column as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1) if len(column) else np.empty((0, 0), kind)


def _sign(ngram: int, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                some = np.flatnonzero(np.diff(words.bounds))
                grams, bounds = ngram_hashes(words, ngram)
                signed = signatures(grams, np.append(bounds[some], len(grams)), count)
                keys = np.stack([sequence_hashes(words, salt)[some] for salt in (1, 2)], axis=1)
                key, signature = ([None] * part.num_rows for _ in range(2))
                for i, k, v in zip(some, keys, signed):
                    key[i], signature[i] = k.tobytes(), v.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(key, pa.binary()), pa.array(signature, pa.binary())],
                    ["doc_id", "text_key", "words_key", "signature"],
                )

    return run


def sequence_hashes(words: Words, salt: int) -> np.ndarray:
    """A 64-bit hash of each text's words in order."""
    up, down = powers(len(words.starts) + 1)
    sums = np.zeros(len(words.starts) + 1, np.uint64)
    np.cumsum(mixed(words.hashes() + np.uint64(salt)) * up[:-1], out=sums[1:])
    first, last = words.bounds[:-1], words.bounds[1:]
    return mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def _compare_band(threshold: float, tolerance: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Edges of a band's classes that survive, at most one per class."""

    def run(group: pa.Table) -> pa.RecordBatch:
        signed = unpacked(group.column("signature"))
        fewest = fewest_agreements(threshold, tolerance, signed.shape[1])

        far = ~group.column("near").to_numpy()

        def similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            out = np.zeros((len(left), len(right)), dtype=bool)
            for i, row in enumerate(left):  # two classes near the leader are joined already
                wanted = np.arange(len(right)) if far[row] else np.flatnonzero(far[right])
                if len(wanted):
                    own = np.broadcast_to(signed[row], (len(wanted), signed.shape[1]))
                    out[i, wanted] = survive(own, signed[right[wanted]], fewest)
            return out

        left, right, linked = block_links(group, similar)
        root = local_roots(linked, left, right, len(signed))
        moved = np.flatnonzero(root != np.arange(len(signed)))
        keys = group.column("words_key").combine_chunks()
        return pa.RecordBatch.from_arrays([keys.take(pa.array(moved)), keys.take(pa.array(root[moved]))], ["src", "dst"])

    return run


def _gram_sets(ngram: int) -> Callable[[pa.Array], pa.Array]:
    def run(texts: pa.Array) -> pa.Array:
        sets: list[bytes] = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            grams, bounds = ngram_hashes(split_words(part.column("text")), ngram)
            sets += [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(sets, pa.binary())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return run


def jaccard_reaches(left: list[np.ndarray], right: list[np.ndarray], threshold: float, columns: int = 4096) -> np.ndarray:
    """Whether each set on the left and each on the right have at least
    ``threshold`` of their union in common. Common members are counted as
    products of membership matrices, some members at a time."""
    values, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    sizes = np.bincount(owner, minlength=len(left) + len(right)).astype(np.float64)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(left), len(right)))
    for at in range(0, len(values), columns):
        a, b = np.searchsorted(place, (at, at + columns))
        member = np.zeros((len(sizes), min(columns, len(values) - at)), np.float32)
        member[owner[a:b], place[a:b] - at] = 1
        common += member[: len(left)] @ member[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= threshold * union


def _verify(threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Links of each class to others of its cluster, counted in texts, and an edge for each that has one."""

    def run(group: pa.Table) -> pa.RecordBatch:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("grams").to_pylist()]
        copies = group.column("copies").to_numpy()
        left, right, linked = block_links(group, lambda a, b: jaccard_reaches([sets[i] for i in a], [sets[i] for i in b], threshold))
        count = np.zeros(len(sets), np.int64)
        count[left] = linked @ copies[right]
        if left is not right:
            count[right] = copies[left] @ linked
        keys = group.column("words_key").combine_chunks()
        root = local_roots(linked, left, right, len(sets))
        return pa.RecordBatch.from_arrays([keys, keys.take(pa.array(root)), pa.array(count)], ["src", "dst", "links"])

    return run


def similar_texts(
    docs: DataFrame, threshold: float = 0.8, ngram: int = 5, bands: int = 20, rows: int = 4,
    tolerance: float = 1e-4, block: int = 1024,
) -> DataFrame:
    """Join the texts of ``docs`` (doc_id, text) whose sets of word n-grams have
    a Jaccard similarity of at least ``threshold``.

    Returns doc_id, ``text_key`` (a hash of the row's doc_id and text),
    ``class_id`` (smallest doc_id reachable by links), ``n_links`` (other rows
    linked directly, copies included) and ``kept`` (true for one row of each
    class: the smallest doc_id; among equal ones, equal text_keys stay
    together). Words are runs of characters other than ASCII white space,
    compared as they are. A text with fewer words than ``ngram`` has one
    n-gram of all its words. Texts without words link with nothing, and each
    is its own class. Rows may repeat and share a doc_id. Other columns are
    ignored."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", content_key("doc_id", "text").alias("text_key"))
    signed = stored(keyed.mapInArrow(_sign(ngram, bands * rows), "doc_id long, text_key long, words_key binary, signature binary"), "signed")
    sample = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text_key", "signature"))
    classes = stored(
        signed.where("words_key is not null").groupBy("words_key").agg(F.count("*").alias("copies"), sample.alias("sample"))
        .select("words_key", "copies", "sample.*"),
        "classes",
    )
    signature = classes.select(F.col("words_key").alias("of"), "signature")
    width = 4 * rows
    band = F.explode(F.array(*[F.xxhash64(F.substring("signature", 1 + i * width, width), F.lit(i)) for i in range(bands)]))
    banded = classes.select("words_key", band.alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("words_key").alias("leader")).where("n > 1").drop("n")
    candidates = stored(banded.join(shared, "band").where(F.col("words_key") != F.col("leader")), "bands")

    def passes(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = unpacked(left), unpacked(right)
        return pa.array(survive(a, b, fewest_agreements(threshold, tolerance, a.shape[1])) if len(a) else [], pa.bool_())

    passes.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    led = candidates.select("words_key", "leader").distinct()
    led = led.join(signature.withColumnsRenamed({"of": "a", "signature": "left"}), F.col("words_key") == F.col("a"))
    led = led.join(signature.withColumnsRenamed({"of": "b", "signature": "right"}), F.col("leader") == F.col("b"))
    led = stored(led.select("words_key", "leader", F.arrow_udf(passes, "boolean")("left", "right").alias("near")), "led")
    # Bands in which some class is far from the leader are compared throughout.
    judged = candidates.join(led, ["words_key", "leader"])
    mixed_bands = judged.where("not near").select("band").distinct()
    leaders = candidates.select("band", F.col("leader").alias("words_key"), F.lit(True).alias("near")).distinct()
    crowd = judged.select("band", "words_key", "near").unionByName(leaders)
    crowd = crowd.join(mixed_bands, "band").join(signature, F.col("words_key") == F.col("of")).drop("of")
    across = in_block_pairs(crowd, "band", "words_key", block).mapInArrow(
        by_group(["band", "first", "second"], _compare_band(threshold, tolerance)), "src binary, dst binary"
    )
    near = led.where("near").select(F.col("words_key").alias("src"), F.col("leader").alias("dst"))
    clusters = components(stored(near.unionByName(across).distinct(), "candidates")).withColumnRenamed("node", "words_key")
    members = clusters.join(classes.select("words_key", "copies", "doc_id", "text_key"), "words_key")
    texts = keyed.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text_key", "text")
    sets = members.join(texts, ["doc_id", "text_key"]).select(
        "component", "words_key", "copies", F.arrow_udf(_gram_sets(ngram), "binary")("text").alias("grams")
    )
    sets = stored(sets.dropDuplicates(["words_key"]), "sets")
    verified = stored(
        in_block_pairs(sets, "component", "words_key", block)
        .mapInArrow(by_group(["component", "first", "second"], _verify(threshold)), "src binary, dst binary, links long"),
        "verified",
    )
    links = verified.groupBy(F.col("src").alias("words_key")).agg(F.sum("links").alias("links"))
    groups = components(verified.select("src", "dst")).withColumnRenamed("node", "words_key")
    known = classes.select("words_key", "copies").join(groups, "words_key", "left").join(links, "words_key", "left")
    known = known.select("words_key", "copies", F.coalesce("component", "words_key").alias("group"), F.coalesce("links", F.lit(0)).alias("links"))
    found = stored(signed.drop("signature").join(known, "words_key", "left"), "found")
    first = found.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    alone = F.col("group").isNull()
    return found.join(first, F.col("group") == F.col("of"), "left").select(
        "doc_id", "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("links") + F.col("copies") - 1).alias("n_links"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))).alias("kept"),
    )
