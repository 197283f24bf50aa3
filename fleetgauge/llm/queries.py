"""Queries that run each operator over a full corpus table with production settings.

The corpus directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup, jaccard, packing, quality
from fleetgauge.llm.html_extraction import extract_main_text
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.sentence_pieces import SentencePieces
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.sources.dataset import Dataset

CONTEXT_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    return jaccard.find_near_duplicate_groups(_load_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    scanned = scan_licenses(_load_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_sentences")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = train_quality_model(spark, data_dir).score("text")
    scored = _load_documents(spark, data_dir).select("doc_id", _is_held_out(), score)
    scored = scored.toDF("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, with their shared digest."""
    digest = F.sha2(exact_dedup.normalise_text("text"), 256).alias("text_sha256")
    marked = exact_dedup.mark_duplicates(
        _load_documents(spark, data_dir), ["doc_id", digest]
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(Dataset(spark, data_dir).table("pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(_load_documents(spark, data_dir))


def piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = SentencePieces(spark, model).encode_and_verify("text").alias("encoded")
    ids = (
        _load_documents(spark, data_dir)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(_load_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    labels = Dataset(spark, data_dir).table("labels").filter(~_is_held_out())
    return quality.train(_load_documents(spark, data_dir), labels)


def build_packing_manifest(
    docs: DataFrame, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with their checksum."""
    pieces = packing.tokenize_and_split(docs, tokenizer, CONTEXT_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_sequences(checksummed, CONTEXT_TOKENS)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
