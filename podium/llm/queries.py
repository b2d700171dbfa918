"""Ready-made jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bpe import encode_texts
from podium.llm.fingerprints import compare_with_edits
from podium.llm.language_id import fit_languages, identify_languages
from podium.llm.language_model import score_texts
from podium.llm.line_dedup import remove_repeated_lines
from podium.llm.mixing import mix_sources
from podium.llm.packing import pack_documents
from podium.llm.simhash_dedup import near_duplicates
from podium.llm.substring_dedup import remove_repeated_passages
from podium.llm.token_alignment import align_tokens, read_tokenizers
from podium.llm.vector_search import nearest_vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many lie in passages of an earlier document, and a digest of what is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles, and the near-duplicate component it belongs to (at most four bits apart)."""
    found = near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, by id, the 20 other vectors of largest inner product."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language as predicted from its text; a fifth of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how alike these and the next document's are."""
    return compare_with_edits(table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_texts(table(spark, tables_dir, "documents"), tokenizer_file())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat, or nearly repeat, an earlier line of the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a context model of the corpus; a seventh of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_texts(table(spark, tables_dir, "documents"), ~held_out)
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer's tokens lie over each other in every document."""
    files = read_tokenizers(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return align_tokens(table(spark, tables_dir, "documents"), *files).withColumnRenamed("groups", "groups_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, one and a half times all words long."""
    return mix_sources(table(spark, tables_dir, "documents"))
