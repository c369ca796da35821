"""Queries that apply each corpus operator to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import in_fold, read_table
from larder.llm.decontamination import find_contamination
from larder.llm.hamming_search import find_nearest_neighbours, binary_quantize
from larder.llm.language_id import identify_languages, train_language_models
from larder.llm.near_duplicates import find_near_duplicate_components
from larder.llm.packing import split_into_pieces, assign_pieces_to_sequences
from larder.llm.perplexity import score_documents, train_word_model
from larder.llm.sharding import assign_shards, rendezvous_shard
from larder.llm.substrings import remove_repeated_spans
from larder.llm.tokenizing import Vocabulary
from larder.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from larder.llm.toxicity_training import train_toxicity_model
from larder.operators.frames import null_safe_join


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, with one seventh held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_word_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.orders[0].occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of its remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, with one third of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matching benchmark items and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_stats = null_safe_join(
        docs.select("doc_id"), match_stats, ["doc_id"], "left"
    ).fillna(0, ["n_items", "similarity"])
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def hamming_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 50th embedding among all embeddings, by sign-bit Hamming distance."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        F.col("vec_id").alias("id"), binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_neighbours(codes.where(F.col("id") % 50 == 0), codes, k)


def packed_sequences(
    spark: SparkSession, data_dir: str, sequence_length: int = 1024
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark),
        sequence_length,
    )
    piece_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(piece_checksums, sequence_length)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using character models trained with one quarter of the corpus held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    languages = identify_languages(docs, train_language_models(docs.where(~held_out)))
    return languages.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and the shard it would get if one more were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = rendezvous_shard(F.col("doc_id"), [1] * (n_shards + 1))
    return assign_shards(records, [1] * n_shards).withColumn("grown_shard", grown_shard)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.85."""
    components = find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )
    return components.drop("text_hash")
