"""Extract the visible text of web pages, preserving its layout."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import with_computed_columns
from meterlake.llm.html_layout import render
from meterlake.llm.html_tree import Page


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns parsed from ``html``, in one pass with no shuffle.

    Blocks start on a new line, and paragraphs are separated by a blank line. List items keep their
    marker and indentation, table cells are aligned in columns, and preformatted text keeps its
    whitespace. Menus and footers are visible, so they are included too.

    Scripts, styles, templates, comments and fallback content are excluded, as is anything hidden
    by the ``hidden`` attribute, ``display`` or ``visibility``. Styles are read from the element
    and from earlier ``<style>`` rules that select by a single tag, class or id.

    Malformed HTML is accepted. Null HTML produces a null ``text``, and a page without a title a
    null ``title``. Existing columns with those names are overwritten; all others are preserved.
    """
    return with_computed_columns(
        pages_df,
        [F.make_valid_utf8("html")],
        "title string, text string",
        _extract_batch,
    )


def _extract_batch(batch: pa.Array) -> dict[str, list[str | None]]:
    titles, texts = [], []
    for html in batch.to_pylist():
        page = Page(html or "")
        titles.append(page.title)
        texts.append(None if html is None else render(page.body))
    return {"title": titles, "text": texts}
