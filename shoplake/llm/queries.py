"""Runnable corpus jobs: each reads the tables of a data folder and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import shared_dir

from . import (bpe, collocations, decontaminate, exact_topk, jaccard_join, language_id, license_scan, near_dup,
               toxicity, web_archive, wrapper_extract)
from .common import remainder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    One document in five is held out of training, chosen by a checksum of its
    id, so that the predictions on it show the accuracy on unseen texts.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_dup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and checksums."""
    codec = bpe.BytePairCodec(tokenizer_file(tokenizer_dir))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, codec).drop("text"), codec)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document.

    One document in three is held out of training, chosen by a checksum of its
    id, to show how the scores hold on unseen texts.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(remainder("doc_id", 3) != 1))
    scored = toxicity.score_toxicity(docs, model, into="score")
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector.

    Components are scaled by 256 and rounded down, which makes scores exact
    integers. Vectors with a component that is null or not finite are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return exact_topk.exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back through its capture index."""
    pages = _table(spark, data_dir, "pages")
    folder = f"{shared_dir(spark)}/llm/archive-{uuid.uuid4().hex}"
    index = web_archive.build_index(web_archive.write_archives(pages, folder), folder)
    captures = web_archive.lookup(pages, index, folder)
    return web_archive.read_records(captures, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return wrapper_extract.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by shared four-word sequences, with its number of them."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))
