"""Locate the input tables and tokenizer model for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def piece_model_path(model_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``model_dir``, by default the local TOKENIZER_DIR."""
    if model_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError(
                f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
            )
        model_dir = os.environ["TOKENIZER_DIR"]
    return os.path.join(model_dir, PIECE_MODEL_FILE)
