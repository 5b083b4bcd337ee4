"""The operators of this package over whole tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.collocations import mine_collocations
from earshot.llm.credential_links import KINDS, credential_spans
from earshot.llm.hamming_search import nearest_codes, sign_code
from earshot.llm.language_id import predict_languages, train_language_filter
from earshot.llm.main_text import extract_main_text
from earshot.llm.near_duplicates import near_duplicate_groups
from earshot.llm.passages import drop_repeated_passages
from earshot.llm.pieces import encode_pieces
from earshot.llm.ranked_search import rank_documents
from earshot.llm.source_mixing import mixing_plan
from earshot.llm.toxicity import score_toxicity, train_toxicity
from earshot.llm.url_filter import judge_urls


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out(doc_id: Column) -> Column:
    """The fifth of the documents that language models do not learn from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the URL models."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding, among all embeddings."""
    codes = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learned from four fifths of the labelled documents."""
    docs = _documents(spark, data_dir)
    model = train_language_filter(docs.where(~_held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text"),
                             model).drop("text")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the smallest id of a group is kept."""
    groups = near_duplicate_groups(_documents(spark, data_dir), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier documents."""
    return (drop_repeated_passages(_documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases, with the counts that make them strong."""
    return mine_collocations(_documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, as a check for leaked test questions."""
    return rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled documents."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.where(~_held_out(F.col("doc_id"))).select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document, with a digest of the plain ones."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    plain = [kind.name for kind in KINDS if kind.strong]
    base = F.filter("spans", lambda s: s["kind"].isin(plain))
    return credential_spans(_documents(spark, data_dir)).select(
        "doc_id", *map(count, plain),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, to bring every source near its target."""
    return mixing_plan(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_model() -> str:
    """The SentencePiece model that queries use: a file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of pieces, a digest of their ids, and whether they decode to the text."""
    decoded = encode_pieces(_documents(spark, data_dir).select("doc_id", "text"), tokenizer_model(), decoded=True)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))
