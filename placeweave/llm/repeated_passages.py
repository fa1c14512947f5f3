"""Removing passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one text. Every word covered by a
window that also starts anywhere else, in the same text or another, is
removed; all windows are judged on the input.

1. Each window has an anchor: the smallest hash among its phrases of
   ``phrase`` words. Equal windows have equal anchors, so only windows whose
   anchor occurs at least twice can repeat. Runs of neighbouring windows
   share an anchor and travel as one row of numbers.
2. The passages behind those runs are cut from the texts and dealt to shards
   by anchor. Equal passages are merged and counted before they are dealt,
   so a passage in a third of all texts reaches its shard as one row.
3. Each shard indexes its passages (:mod:`placeweave.llm.fm_index`) and
   searches them word by word for windows that occur elsewhere. Words are
   numbered by their 64-bit hashes, so a shard holds a few numbers per word
   and no text. The hashes of phrases before it only route.
4. The covered words are cut out of the texts.

An anchor with more than ``crowd`` runs (the edge of a very common passage)
would overfill its shard. Its windows are routed singly by their whole
content instead: equal ones merge, so no shard depends on how common a
passage is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.fm_index import FMIndex
from placeweave.llm.tables import content_key
from placeweave.llm.words import rolling, slices, split_words
from placeweave.sources.tables import stored

LONGEST_RUN = 64  # windows in one passage, which bounds the steps of a search


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchor_runs(hashes: np.ndarray, bounds: np.ndarray, window: int, phrase: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the text, the first
    word, the number of windows, the anchor, and 2 instead of 1 where the
    anchor lies at several places, so that the run may repeat itself."""
    width = window - phrase + 1
    phrases = rolling(hashes, phrase)
    anchors = sliding_minimum(phrases, width)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + window <= bounds[1:][text])
    if not len(starts):
        empty = np.empty(0, np.int64)
        return {"text": empty, "start": empty, "windows": empty, "anchor": empty, "places": empty}
    anchor = anchors[starts]
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(fresh)
    sizes = np.diff(np.append(heads, len(starts)))
    parts = -(-sizes // LONGEST_RUN)  # long runs are cut; the parts overlap by a window
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    heads = np.repeat(heads, parts) + part * LONGEST_RUN
    sizes = np.minimum(np.repeat(sizes, parts) - part * LONGEST_RUN, LONGEST_RUN)
    start, anchor = starts[heads], anchor[heads]
    first, last = np.full(len(start), -1), np.full(len(start), -1)
    for step in range(width):
        here = start + step
        first = np.where((first < 0) & (phrases[here] == anchor), here, first)
        here = start + sizes + width - 2 - step
        last = np.where((last < 0) & (phrases[here] == anchor), here, last)
    return {
        "text": text[start], "start": start - bounds[text[start]], "windows": sizes,
        "anchor": anchor.view(np.int64), "places": np.where(first == last, 1, 2),
    }


def _find_anchors(window: int, phrase: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                found = anchor_runs(words.hashes(), words.bounds, window, phrase)
                text = pa.array(found["text"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id_key").take(text), part.column("text_key").take(text)]
                    + [pa.array(found[c].astype(t)) for c, t in (("anchor", "i8"), ("start", "i4"), ("windows", "i4"), ("places", "i4"))],
                    ["id_key", "text_key", "anchor", "start", "windows", "places"],
                )

    return run


def content_hash(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def _cut_passages(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out: dict[str, list] = {c: [] for c in ("id_key", "text_key", "anchor", "start", "passage", "n_words")}
                for id_key, text_key, text, runs in zip(*(part.column(c).to_pylist() for c in ("id_key", "text_key", "text", "runs"))):
                    words = text.encode().split()
                    for r in runs:
                        size = 1 if r["crowded"] else r["windows"]
                        for start in range(r["start"], r["start"] + r["windows"], size):
                            passage = b" ".join(words[start : start + size + window - 1])
                            anchor = content_hash(passage) if r["crowded"] else r["anchor"]
                            for name, value in zip(out, (id_key, text_key, anchor, start, passage.decode(), size + window - 1)):
                                out[name].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                    ("id_key", pa.int64()), ("text_key", pa.int64()), ("anchor", pa.int64()),
                    ("start", pa.int32()), ("passage", pa.string()), ("n_words", pa.int32()),
                ]))

    return run


def covered_spans(found: np.ndarray, window: int) -> list[int]:
    """Begin and end, in turn, of the words covered by the windows ``found``."""
    at = np.flatnonzero(found)
    if not len(at):
        return []
    gaps = np.flatnonzero(np.diff(at) > window)
    begins = at[np.concatenate([[0], gaps + 1])]
    ends = at[np.concatenate([gaps, [len(at) - 1]])] + window
    return np.stack([begins, ends], axis=1).ravel().tolist()


def _search_shard(window: int) -> Callable[[pa.Table], pa.Table]:
    def run(shard: pa.Table) -> pa.Table:
        parts = [split_words(part.column("passage")) for batch in shard.to_batches() for part in slices(batch, "passage")]
        numbers, _ = pd.factorize(np.concatenate([words.hashes() for words in parts]))
        lengths = np.concatenate([np.diff(words.bounds) for words in parts])
        del parts
        index = FMIndex(numbers + 1, np.concatenate([[0], np.cumsum(lengths)]), shard.column("copies").to_numpy(), window)
        found = index.repeated_windows()
        spans = [covered_spans(found[s : s + n], window) for s, n in zip(index.starts, index.lengths)]
        some = pa.array(np.flatnonzero([len(x) > 0 for x in spans]))
        out = shard.select(["anchor", "passage_key"]).append_column("spans", pa.array(spans, pa.list_(pa.int32())))
        return out.take(some)

    return run


def _keep_rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words in its spans, with both word counts."""
    column, total, gone = [], [], []
    for part in slices(pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"]), "text"):
        words = split_words(part.column("text"))
        counts = np.diff(words.bounds)
        removed = np.zeros(len(counts), np.int64)
        kept_texts = part.column("text").to_pylist()
        for i in np.flatnonzero(pc.is_valid(part.column("spans"))):
            keep = np.zeros(counts[i] + 2, dtype=bool)
            keep[1:-1] = True
            for span in part.column("spans")[i].as_py():
                for begin, end in zip(span["spans"][::2], span["spans"][1::2]):
                    keep[1 + span["start"] + begin : 1 + span["start"] + end] = False
            removed[i] = counts[i] - keep.sum()
            first = words.bounds[i]
            begins = words.starts[first + np.flatnonzero(keep[1:-1] & ~keep[:-2])]
            ends = words.ends[first + np.flatnonzero(keep[1:-1] & ~keep[2:])]
            kept_texts[i] = b"\n".join(words.buffer[b:e].tobytes() for b, e in zip(begins, ends)).decode()
        column += kept_texts
        total.append(counts)
        gone.append(removed)
    numbers = [pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int64()) for x in (total, gone)]
    return pa.StructArray.from_arrays([pa.array(column, pa.string()), *numbers], ["text", "n_words", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, phrase: int = 16, crowd: int = 60_000, shard_words: int = 1_000_000
) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with repeated passages cut
    from ``text``, plus ``n_words`` (before) and ``n_removed``.

    Words are runs of characters other than ASCII white space. A text without
    removed words stays as it was; in others, a line break stands where words
    were taken out. Null and empty texts have no words and stay as they are.
    Rows may repeat: equal rows count as copies of each other, so their
    windows repeat. Input columns named like the added ones are replaced."""
    keyed = docs.select(
        F.struct("*").alias("row"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"), content_key("doc_id", "text").alias("text_key"),
    )
    texts = keyed.select("id_key", "text_key", "text")
    runs = texts.mapInArrow(
        _find_anchors(window, phrase),
        "id_key long, text_key long, anchor long, start int, windows int, places int",
    )
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1")
    wanted = (
        runs.drop("places").join(shared, "anchor")
        .groupBy("id_key", "text_key")
        .agg(F.collect_set(F.struct("anchor", "start", "windows", (F.col("n") > crowd).alias("crowded"))).alias("runs"))
    )
    passages = stored(
        texts.join(wanted, ["id_key", "text_key"]).mapInArrow(
            _cut_passages(window), "id_key long, text_key long, anchor long, start int, passage string, n_words int"
        ).withColumn("passage_key", F.xxhash64("passage")),
        "passages",
    )
    total = passages.agg(F.sum("n_words")).first()[0] or 0
    shards = math.ceil((total + 1) / shard_words)
    merged = passages.groupBy("anchor", "passage_key", "passage").agg(F.count("*").alias("copies"))
    spans = (
        merged.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard(window), "anchor long, passage_key long, spans array<int>")
    )
    covered = (
        passages.select("anchor", "passage_key", "id_key", "text_key", "start")
        .join(spans, ["anchor", "passage_key"])
        .groupBy("id_key", "text_key")
        .agg(F.collect_set(F.struct("start", "spans")).alias("covered"))
    )
    cut = F.arrow_udf(_keep_rest, "text string, n_words long, n_removed long")
    result = keyed.join(covered, ["id_key", "text_key"], "left").select("row", cut("text", "covered").alias("cut"))
    added = ("n_words", "n_removed")
    kept = [F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return result.select(*kept, *(F.col(f"cut.{c}") for c in added))
