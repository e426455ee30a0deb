"""Fixtures for synthetic edge-case and empty corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_random_text,
    split_words,
)

TABLES = ("documents", "labels", "pages", "embeddings")

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words kept size copies target plan key document removed reader reference computed scan "
    "Detections n_lines set_id token_ids title capture buckets rank count a.b"
).split()


def write_corpus(
    output_dir: Path, sample_dir: str, extra_rows: dict[str, list[tuple]], keep: int
) -> str:
    """Write each table's first ``keep`` sample rows and ``extra_rows`` with conflicting columns."""
    for name in TABLES:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, keep)
        extra_records = [
            dict(zip(sample.schema.names, row)) for row in extra_rows.get(name, ())
        ]
        table = pa.concat_tables(
            [sample, pa.Table.from_pylist(extra_records, sample.schema)]
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["mine"] * len(table), pa.string())
            )
        pq.write_table(table.replace_schema_metadata(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, sample_dir):
    """Add nulls, empty and very long texts, duplicates and conflicting columns to the sample."""
    rng = random.Random(0)
    samples = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    words = [
        word
        for text in samples
        for word in split_words(text)
        if word.strip(".,").isalpha()
    ]
    long_text = "\n".join(
        " ".join(rng.choices(words, k=size)) for size in (30_000, *[40] * 500)
    )
    notices = "MIT license; Apache-License " * 9
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 30),
        notices,
    ]
    large_page = f"<p>{make_random_text(rng, 300)}"
    pages = [*EDGE_CASE_TEXTS * 2, *[large_page] * 3, long_text]
    rows = {
        "documents": list(enumerate(texts, 10_000)),
        "labels": [(None, 1, 0), (10_000, 0, None), (10_003, None, None)],
        "pages": [(page_id, None, html) for page_id, html in enumerate(pages, 10_000)],
        "embeddings": [(10_000, None), (10_100, [0.0] * 64), (None, [1.0] * 64)],
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), sample_dir, rows, keep=1000
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, sample_dir):
    """Write an empty corpus and return its directory."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), sample_dir, {}, keep=0)
