"""Jobs over a folder of corpus tables: each applies one operator to a whole
table, with the settings used in production, and returns one row per result.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.chat import conversation_digests, format_conversations
from placeweave.llm.class_scores import score_texts
from placeweave.llm.collision_search import nearest_vectors
from placeweave.llm.embedding_dedup import near_duplicate_vectors
from placeweave.llm.mixing import mix_sources
from placeweave.llm.ngram_join import similar_texts
from placeweave.llm.packing import pack_texts
from placeweave.llm.quality import fit_quality_model, quality_score
from placeweave.llm.repeated_passages import remove_repeated_passages
from placeweave.llm.tables import read_corpus
from placeweave.llm.token_counts import token_count
from placeweave.llm.warc import archived_pages

GOOD = 0.3  # texts with at least this score are accepted
TOKEN_LIMIT = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(one_in: int = 5) -> F.Column:
    """A fifth (or another part) of all documents, kept out of training to measure the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0, F.lit(False))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its words, how many repeat elsewhere, and a digest of the rest."""
    cut = remove_repeated_passages(read_corpus(spark, corpus_dir, "documents").select("doc_id", "text"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    return archived_pages(read_corpus(spark, corpus_dir, "pages"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels not held out."""
    docs = read_corpus(spark, corpus_dir, "documents")
    labels = read_corpus(spark, corpus_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read_corpus(spark, corpus_dir, "embeddings"))


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    text = F.coalesce("text", F.lit(""))
    counted = read_corpus(spark, corpus_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count("text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def vector_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, to watch the quality of the embedding space."""
    return nearest_vectors(read_corpus(spark, corpus_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mix = mix_sources(read_corpus(spark, corpus_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classes of documents with similar 5-word shingles, and each document's number of links."""
    return similar_texts(read_corpus(spark, corpus_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")


def document_likelihood(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How likely each document is under a language model of nine tenths of them."""
    scored = score_texts(read_corpus(spark, corpus_dir, "documents"), ~held_out(10))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    pieces = pack_texts(read_corpus(spark, corpus_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back as counts and digests."""
    return conversation_digests(format_conversations(turns))
