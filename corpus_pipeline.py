"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Null, empty and duplicate rows are handled by the underlying operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.inputs import piece_model_path, read_table
from meterlake.llm.jaccard_join import drop_near_duplicates
from meterlake.llm.line_dedup import remove_similar_lines
from meterlake.llm.mixing import explode_copies
from meterlake.llm.quality import score_quality
from meterlake.llm.queries import corpus_quality_model, apply_standard_mix
from meterlake.llm.staging import stored, workspace
from meterlake.llm.tokenization import encode_documents, load_model

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_USED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty texts."""
    scored_df = score_quality(
        _alias_extra_columns(docs), corpus_quality_model(spark, sf_dir)
    )
    return _restore_extra_columns(docs, scored_df.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank by the removal."""
    deduped_df = remove_similar_lines(_alias_extra_columns(docs))
    filtered_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _restore_extra_columns(
        docs, filtered_df.withColumn("n_chars", F.length("text").cast("long"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return _restore_extra_columns(
        docs, explode_copies(apply_standard_mix(_alias_extra_columns(docs)))
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with SentencePiece token ids, verified by decoding. Null text gives null ids."""
    return encode_documents(docs, load_model(piece_model_path()), verify=True).drop(
        "text"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so they cannot collide with an operator's output columns."""
    indexed_columns = enumerate(docs.columns)
    aliases = [
        name if name in _USED_COLUMNS else f"extra_{index}"
        for index, name in indexed_columns
    ]
    return docs.toDF(*aliases)


def _restore_extra_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Select the :func:`_alias_extra_columns` columns from ``result_df`` and undo the aliasing."""
    return result_df.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)
