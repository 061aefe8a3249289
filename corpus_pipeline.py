"""From raw documents to token ids: a corpus pipeline of five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.llm import language, mixing, pieces, quality, similarity
from deskware.llm.jobs import held_out
from deskware.llm.tables import corpus_table, stored


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as the struct ``row``, beside the columns that a stage works on, so that no other column is touched."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the identified language; texts of no clear language go."""
    model = language.train(docs.where(~held_out()))
    found = language.identified(whole_rows(docs, "text"), model)
    clear = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    return clear.select(*(F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the texts that pass the quality rules."""
    return quality.judged(whole_rows(docs, "text")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of similar texts.

    Rows are numbered and written first: ids may be missing or repeated, and a
    number must stay with its row when a task runs again.
    """
    numbered = stored(whole_rows(docs, "text").select("row", F.monotonically_increasing_id().alias("doc_id")), "numbered-documents")
    classes = similarity.joined(numbered.select("doc_id", "row.text"))
    surplus = stored(classes.where("doc_id != component_id").select("doc_id"), "surplus-documents")
    return numbered.join(surplus, "doc_id", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents until the sources stand in their target proportions."""
    mix = mixing.mixed(whole_rows(docs, "doc_id", "source", "text"))
    return mix.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, packed as 32-bit integers, and a digest of the text that they decode to.

    The vocabulary is that in TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encoded(docs, model, keep=["doc_id", "lang", "source"]).select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("identify language", identify_language),
    ("apply quality rules", apply_quality_rules),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
