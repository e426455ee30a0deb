"""Record which files a job reads by inspecting the query plans of its actions."""

from __future__ import annotations

import contextlib
import io
import re
from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class FileScan(NamedTuple):
    """A file scan node in a physical plan."""

    location: str
    columns: list[str]
    partition_filters: str


def get_file_scans(df: DataFrame) -> list[FileScan]:
    """Return the file scans in the physical plan of ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.select("*").explain("formatted")
    sections = explain_output.getvalue().split("\n\n")
    return [
        FileScan(
            node["Location"],
            re.findall(r"(\w+):", node["ReadSchema"]),
            node.get("PartitionFilters", ""),
        )
        for node in (
            dict(re.findall(r"^(\w+): (.*)", text, re.MULTILINE)) for text in sections
        )
        if "Location" in node
    ]


@contextlib.contextmanager
def recorded_scans() -> Iterator[list[FileScan]]:
    """Record the file scans of each checkpoint, collect, count and save in the ``with`` block."""
    scans = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            scans.extend(
                get_file_scans(self if isinstance(self, DataFrame) else self._df)
            )
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patcher:
        for name in ("checkpoint", "collect", "count"):
            patcher.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        patcher.setattr(DataFrameWriter, "save", wrap_action(DataFrameWriter.save))
        yield scans


def filter_scans_by_table(scans: list[FileScan], table) -> list[FileScan]:
    """Return the scans that read files under the path of ``table``."""
    return [scan for scan in scans if f"{table.path}/" in scan.location]
