"""Jobs over a folder of corpus tables: ``documents``, ``pages`` and ``labels``.

Each takes a session and the folder, and returns one row for each document, page
or piece. A third of the labels, or a fifth for quality, is held out for checks:
which ones depends on a hash of the document id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm.exact_copies import group_copies
from velora.llm.language import fit_language, name_languages
from velora.llm.licenses import find_notices
from velora.llm.line_rules import clean_lines
from velora.llm.packing import pack_documents
from velora.llm.page_text import extract_text
from velora.llm.quality import fit_quality, score_quality
from velora.llm.sentence_pieces import decode_pieces, encode_pieces
from velora.llm.simhash import group_near_copies
from velora.llm.token_files import encode_documents, read_token_files, write_token_files
from velora.llm.toxicity import fit_toxicity, score_toxicity
from velora.session import run_dir

TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def id_class(parts: int) -> Column:
    """The class of a document id, from 0 to ``parts`` - 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole corpus as token files and return what they hold: start, length and checksum of each document."""
    folder = run_dir(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, end_id=2) \
        .write.option("compression", "zstd").parquet(f"{folder}/encoded")
    write_token_files(spark.read.parquet(f"{folder}/encoded"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a model that never saw the held-out third of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = id_class(3) == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal text; of each group the one with the largest id stays."""
    return group_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every document line by line and say which documents keep enough of their text."""
    return clean_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("text", "clean_text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, with a model that never saw the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = id_class(5) == 0
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
                                             (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, end_id=0) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to."""
    groups = group_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find license notices in every document."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "licenses")


def sentence_piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with SentencePiece, decode the ids again, and return counts and checksums of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return decode_pieces(encoded, path).select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the language of every document, learned from documents outside a held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = id_class(4) == 2
    model = fit_language(docs, ~held_out)
    return name_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("similarity").alias("score"), "within_reach")
