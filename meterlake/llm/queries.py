"""Run each corpus operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import warc
from meterlake.llm.columns import extract_words
from meterlake.llm.html_text import extract_text
from meterlake.llm.inputs import piece_model_path, read_table
from meterlake.llm.jaccard_join import near_duplicate_groups
from meterlake.llm.license_rules import RULES
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.line_dedup import remove_similar_lines
from meterlake.llm.mixing import cycling_weights, mix_sources
from meterlake.llm.neighbours import nearest_neighbours
from meterlake.llm.quality import score_quality, train_quality_model
from meterlake.llm.quality_model import QualityModel
from meterlake.llm.substring_dedup import remove_repeated_passages
from meterlake.llm.tokenization import encode_documents, load_model
from meterlake.sources.storage import create_scratch_dir

# The licence report counts every mention of these phrases, even within a more specific match.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")

MIX_WEIGHT_CYCLE = (5, 2, 1)
MIX_TOTAL_EPOCHS = 1.5
MIX_MAX_EPOCHS = 2

# The neighbour report uses vectors whose id is a multiple of this value as queries.
QUERY_ID_STEP = 100


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus's labelled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels)


def apply_standard_mix(docs: DataFrame) -> DataFrame:
    """Add each document's ``copies`` count using the production mix settings."""
    weights = cycling_weights(docs, MIX_WEIGHT_CYCLE)
    return mix_sources(docs, weights, MIX_TOTAL_EPOCHS, MIX_MAX_EPOCHS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages (20+ words) and a hash of the remaining words."""
    docs = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(
        F.array_join(extract_words(F.coalesce("text", F.lit(""))), " "), 256
    )
    return docs.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "duplicate_spans"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base phrase positions and detected licences for each document."""
    docs = scan_licenses(read_table(spark, data_dir, "documents"))
    patterns = [rule.pattern for rule in RULES]
    base_rule_ids = [patterns.index(phrase) for phrase in BASE_LICENSE_PHRASES]
    matches = F.filter("detections", lambda match: match["rule"].isin(base_rule_ids))
    return docs.select(
        "doc_id",
        "n_words",
        F.size(matches).cast("long").alias("n_base"),
        F.array_min(matches["first_word"]).alias("first_word"),
        F.array_max(matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(matches["label"], "licenses")), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
        "licenses",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    mixed = apply_standard_mix(read_table(spark, data_dir, "documents"))
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, load_model(piece_model_path()), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines and return each document's removed lines and text."""
    docs = remove_similar_lines(read_table(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long")
    return docs.select(
        "doc_id", "n_lines", n_removed.alias("n_removed"), "removed_lines", "text"
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each query in the full embeddings table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives, then read back, verify and report each record."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return warc.read_archives(spark, archive_dir).select(
        headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        headers[warc.ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
        "error",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, corpus_quality_model(spark, data_dir)).drop("text")
