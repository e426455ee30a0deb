"""Encode documents to SentencePiece token ids and decode them. Neither requires a shuffle."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import as_bytes, with_computed_columns
from meterlake.llm.unigram import UnigramModel


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece ``.model`` file with byte fallback. Only the driver needs the file."""
    return _build_model(Path(path).read_bytes())


def encode_documents(
    docs: DataFrame, model: UnigramModel, *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the most likely tokenization of ``text``, and its length ``n_tokens``.

    With ``verify``, also add ``round_trip``, which is true if the ids decode back to the text.
    Existing columns with these names are replaced; all others are preserved. Null text yields null
    ids, 0 tokens and a true ``round_trip``. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    # The broadcast size depends only on the vocabulary: about 2 MB for 32,000 pieces.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_model.value.encode(as_bytes(texts))
        result = {
            "token_ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            ),
            "n_tokens": ids.value_lengths(),
        }
        if verify:
            decoded = pa.array(broadcast_model.value.decode(ids), texts.type)
            result["round_trip"] = pc.equal(decoded, texts).fill_null(True)
        return result

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        docs, [F.make_valid_utf8("text")], schema, encode_batch
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``text``, decoded from ``token_ids``; see :meth:`UnigramModel.decode`."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        encoded,
        [F.col("token_ids")],
        "text string",
        lambda ids: {"text": broadcast_model.value.decode(ids)},
    )


@lru_cache(maxsize=2)
def _build_model(model_proto: bytes) -> UnigramModel:
    return UnigramModel(model_proto)
