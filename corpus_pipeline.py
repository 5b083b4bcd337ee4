"""Turn a raw document table into tokenized training text, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept. All stages but the last return the columns of ``documents``.
Between stages the rows are written as Parquet to the shared workspace, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.credential_links import redact_credentials
from earshot.llm.language_id import predict_languages, train_language_filter, usual_scores
from earshot.llm.near_duplicates import near_duplicate_groups
from earshot.llm.pieces import encode_pieces
from earshot.llm.queries import tokenizer_model
from earshot.llm.source_mixing import mix_sources
from earshot.operators.ordering import number_in_order
from earshot.session import new_run_dir

LEAST_LANGUAGE_SCORE = 0.2
FAR_SPREADS = 3


def _as_struct(docs: DataFrame) -> Column:
    """All columns of a row as one, so that none can clash with what a stage adds."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labels teach.

    A text is in none of them when its score is below ``LEAST_LANGUAGE_SCORE`` and
    also far below what is usual for its label and for its predicted language. The
    documents of a rare language share few n-grams and all score low, so they stay.
    """
    lettered, model = docs.where(F.regexp_like("text", F.lit(r"\p{L}"))), train_language_filter(docs)
    if not model.languages:
        return lettered
    usual = usual_scores(lettered, model).select("lang", F.least(
        F.lit(LEAST_LANGUAGE_SCORE), F.col("usual") / 2, F.col("usual") - FAR_SPREADS * F.col("spread")).alias("least"))
    limits = spark.createDataFrame(usual.collect(), usual.schema)
    judged = (predict_languages(lettered.select(_as_struct(docs).alias("row"), "text", "lang"), model)
              .join(F.broadcast(limits.toDF("_label", "_least")), F.col("lang") == F.col("_label"), "left")
              .join(F.broadcast(limits.toDF("_found", "_least_found")), F.col("lang_pred") == F.col("_found"), "left"))
    # A score of 0 names no language, so only the label counts then.
    fits = (F.col("score") >= F.col("_least")) | ((F.col("score") > 0) & (F.col("score") >= F.col("_least_found")))
    return judged.where(fits).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids that repeat or are missing do not tell documents apart; all are then
    replaced by the places of the documents in the order of their ids.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        rows = docs.select(_as_struct(docs).alias("row"), F.col("doc_id").alias("place"))
    else:
        rows = number_in_order(docs.select(_as_struct(docs).alias("row")), F.col("row.doc_id").asc_nulls_last(),
                               F.xxhash64("row.text"))
    groups = near_duplicate_groups(rows.select(F.col("place").alias("doc_id"), "row.text"))
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("place"))
    return rows.join(dropped, "place", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    redacted = redact_credentials(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source nears its share of the words."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    encoded = encode_pieces(docs, tokenizer_model())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_target_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs, root = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
