"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

``run(spark, root)`` applies the stages to ``<root>/documents.parquet``. Each stage takes
the session, the documents that the stage before kept, and the table root. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import leak_finders
from ledgerflow.llm.jobs import held_out, tokenizer_file
from ledgerflow.llm.language_id import fit_languages, identify_languages
from ledgerflow.llm.sentencepiece_bpe import pieces_codec
from ledgerflow.llm.simhash import simhash_groups
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.session import scratch_path
from ledgerflow.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are likelier ordinary than toxic."""
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out()))
    return docs.filter(model.score("text") < 0.5)


def drop_without_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language is doubtful or none of those that documents declare.

    The language column counts as the declaration and the source as the host.
    Rejected texts are few and are matched by a hash, so the kept ones are not shuffled.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    pages = docs.select(text_key.alias("text_key"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"))
    found = identify_languages(pages, fit_languages(docs), ["text_key"])
    path = scratch_path(spark, "rejected-languages")
    (found.groupBy("text_key").agg(F.max(F.coalesce("confidence", F.lit(0.0))).alias("best"))
     .filter("best < 0.5").select("text_key").write.parquet(path))
    return docs.join(spark.read.parquet(path), text_key == F.col("text_key"), "left_anti")


def keep_one_of_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    path = scratch_path(spark, "numbered-documents")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    docs.select(row, F.monotonically_increasing_id().alias("number")).write.parquet(path)
    numbered = spark.read.parquet(path)
    # Rows are numbered in the order of their ids, so that equal or missing ids are told apart too.
    place = F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("doc_id"), "number")
    groups = simhash_groups(numbered.select(place.alias("doc_id"), F.col("row.text").alias("text")))
    dropped_path = scratch_path(spark, "near-duplicates")
    groups.filter("doc_id != component_id").select("doc_id.number").write.parquet(dropped_path)
    return numbered.join(spark.read.parquet(dropped_path), "number", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    for find in leak_finders(read_table(spark, root, "benchmark")):
        docs = docs.filter(F.size(find("text")) == 0)
    return docs


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's id and the ids of its SentencePiece tokens."""
    encode, _ = pieces_codec(spark, tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", encode("text").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_without_language),
    ("near-duplicates", keep_one_of_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages; each one's result is written to the shared scratch folder and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
