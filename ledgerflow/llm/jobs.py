"""Ready-to-run jobs over a table root: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.chat_format import format_conversations, loss_parts, plain_text, read_turns
from ledgerflow.llm.decontamination import find_leaks
from ledgerflow.llm.hilbert import hilbert_shards
from ledgerflow.llm.language_id import declared_language, fit_languages, identify_languages, page_text
from ledgerflow.llm.nearest import nearest_neighbours
from ledgerflow.llm.sentencepiece_bpe import pieces_codec
from ledgerflow.llm.simhash import simhash_groups
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.llm.url_rules import judge_urls, url_host
from ledgerflow.session import scratch_path
from ledgerflow.tables import read_table

#: The crawl policy: host, path prefix and verdict.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the crawl policy."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards along a Hilbert curve over source, language and length.

    Row counts of the shards differ by at most one (law ``rows``). Sizes and checksums
    are taken from the stored shards.
    """
    sharded = hilbert_shards(read_table(spark, root, "documents"), ["source", "lang", "n_chars"], 40, ["doc_id"])
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids and decoded again: token counts and digests of both."""
    encode, decode = pieces_codec(spark, tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, root, "documents").select("doc_id", encode("text").alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, read back from the formatted texts."""
    done = format_conversations(conversations)
    read = done.select("conv_id", "formatted", read_turns("formatted").alias("said"),
                       plain_text(loss_parts(F.col("formatted"), F.col("turns"))).alias("learned"))
    turns = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("said").cast("long").alias("n_turns"),
                       F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, written to entropy-coded files in doc_id order and read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles, and its group of near-duplicates."""
    groups = simhash_groups(read_table(spark, root, "documents"), words_per_shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its edits and its place in words."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host; learned from the documents."""
    model = fit_languages(read_table(spark, root, "documents"))
    html = F.coalesce("html", F.lit(""))
    pages = read_table(spark, root, "pages").select(
        "page_id", page_text(html).alias("text"), declared_language(html).alias("declared"),
        url_host(F.col("url")).alias("host"))
    return identify_languages(pages, model, ["page_id"])
