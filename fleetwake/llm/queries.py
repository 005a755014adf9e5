"""Queries that apply the operators to the corpus tables and return compact, comparable results.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, expr

from fleetwake.llm import bpe
from fleetwake.llm.decontamination import with_contamination
from fleetwake.llm.jaccard import with_similarity_class
from fleetwake.llm.language import fit_dictionaries, with_language
from fleetwake.llm.pii import replace_personal_data
from fleetwake.llm.repeats import with_repeats_removed
from fleetwake.llm.search import quantize, top_k_search
from fleetwake.llm.steps import chunked_udf
from fleetwake.llm.texts import resolve_tokenizer_path
from fleetwake.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score

SURROGATE_SECRET_CONF = "spark.fleetwake.surrogateSecret"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "trial")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _digest_texts(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts])


def _summarize_token_ids(ids: pa.Array) -> pa.Array:
    """Return each list's length and the SHA-256 of its space-separated decimal token ids."""
    # Casting a slice would process the whole batch, so copy the slice first.
    joined_ids = pc.binary_join(
        pa.concat_arrays([ids]).cast(pa.list_(pa.string())), " "
    )
    columns = [pc.list_value_length(ids).cast(pa.int64()), _digest_texts(joined_ids)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256"])


def _digest_words(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 of each text's words, joined by single spaces."""
    return pa.array(
        [
            hashlib.sha256(b" ".join(text.as_py().split())).hexdigest()
            for text in texts.cast(pa.binary())
        ]
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``; return ``doc_id``, ``ids``, token count and digests of the ids and decoded text."""
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    summaries = bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id",
        chunked_udf(_summarize_token_ids, "n_tokens bigint, ids_sha256 string")(
            "ids"
        ).alias("summary"),
        chunked_udf(_digest_texts, "string")("decoded").alias("decoded_sha256"),
        "ids",
    )
    return summaries.select("doc_id", "summary.*", "decoded_sha256", "ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and find the top 5 neighbors of each whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the replacement count."""
    pseudonymized = replace_personal_data(
        read_corpus_table(spark, data_dir), get_surrogate_secret(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_replaced")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return with_token_digests(read_corpus_table(spark, data_dir)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict each document's language and flag low-margin results."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    return with_language(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        expr("language != best_language AS rejected"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35 or more words; return each document's word counts and a digest of the remaining words."""
    cleaned = with_repeats_removed(read_corpus_table(spark, data_dir), min_words=35)
    digest = arrow_udf(_digest_words, "string")("kept_text")
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.85 on four-word shingles."""
    clusters = with_similarity_class(
        read_corpus_table(spark, data_dir), width=4, similarity=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and first matching benchmark item."""
    flagged = with_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(overlap_words)) n_overlap_words",
        "benchmark_item",
    )
