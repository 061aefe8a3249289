"""One function per query, taking a session and the folder that holds the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.llm import alignment, bytepairs, catalogue, language, manifest, mixing, neighbours, pieces, quality, sharding, similarity, warc
from deskware.llm.tables import corpus_table, stored


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mixed(corpus_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    docs = quality.judged(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    m = [F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select("doc_id", *m, "base_failed", "kept", "failed_rules")


def held_out() -> Column:
    """A quarter of the documents, by id, from which no language is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the documents not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    return language.identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that
    TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = pieces.encoded(corpus_table(spark, folder, "documents"), model, keep=["doc_id"])
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 23 of near-equal bytes for all documents, equal texts together."""
    placed = sharding.sharded(corpus_table(spark, folder, "documents").select("doc_id", "text"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC bundles, then list every record as read back from them."""
    bundles = stored(warc.archived(corpus_table(spark, folder, "pages").select("page_id", "url", "html")), "warc")
    return warc.read_back(bundles, payloads=False).drop("payload")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by at least three quarters of their shingles."""
    return similarity.joined(corpus_table(spark, folder, "documents").select("doc_id", "text"), 75)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector by inner product."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def document_byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes that they decode to.

    ``tokenizers`` is the folder of the rank file, by default the one that
    TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = bytepairs.encoded(corpus_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against copies of which half have lost their line breaks."""
    docs = corpus_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    claimed = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], claims={"text": claimed})


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in each document, and how usual its links are.

    ``tokenizers`` is the folder of both vocabulary files, by default the one
    that TOKENIZER_DIR names.
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = alignment.aligned(corpus_table(spark, folder, "documents"), *files, keep=["doc_id"])
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return alignment.scored(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license of every source file: its own, or that of the nearest license file above it."""
    return catalogue.scanned(corpus_table(spark, folder, "files"), corpus_table(spark, folder, "license_texts"))
