"""Queries that apply the operators of this package to whole tables, with their production settings.

Each takes (spark, root), the folder of the Parquet tables, and returns one row
for each document, page or vector, with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.llm import byte_bpe, collocations, language, license_scan, neighbours, order_minhash, packing, toxicity, url_rules, vector_duplicates, warc
from seasonlens.llm.workers import ship_package

# Hosts and path prefixes whose pages are kept out or let in.
DOMAIN_RULES = """
    SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, class_id and kept of every document; near copies share a class and one of them is kept."""
    classes = order_minhash.near_duplicates(_table(spark, root, "documents"))
    return classes.select(F.col("id").alias("doc_id"), F.col("component_id").alias("class_id"), (F.col("id") == F.col("component_id")).alias("kept"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of every fifth one."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    ship_package(spark)
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ship_package(spark)
    ids = _table(spark, root, "documents").select("doc_id", byte_bpe.encoded(F.col("text"), ranks).alias("ids"))
    both = ids.withColumn("decoded", byte_bpe.decoded(F.col("ids"), ranks))
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by samples that leave out every fourth one."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 4) == 2
    samples = language.sample_languages(docs.where(~held_out))
    predicted = language.predicted_languages(docs, samples)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of ``docs``."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json").decode(), capacity)
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    found = neighbours.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.9 or more; one of each class is kept."""
    found = vector_duplicates.near_duplicate_vectors(_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def archived_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record as read back from the archives written of all pages."""
    read = warc.archived_pages(_table(spark, root, "pages"))
    # Responses are measured by the payload that was read, revisits by their headers.
    size = F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long")
    return read.select("page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url, by the domain rules."""
    return url_rules.judged_urls(_table(spark, root, "pages"), spark.sql(DOMAIN_RULES))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Words, license phrases and license labels of every document."""
    return license_scan.license_summary(_table(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2000 collocations of every language, of 2 to 5 words that occur a hundred times or more."""
    return collocations.top_collocations(collocations.collocations(_table(spark, root, "documents")))
