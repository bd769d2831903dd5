"""Reading the input tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a
tables folder.  Reads use the declared schema (see ``riskweave.schemas``), so
Catalyst prunes columns and pushes filters into the scan and a mismatching
delivery fails instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskweave import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds the table, be it one file or a folder: as a pattern, since streams refuse the path of a file."""
    return os.path.join(tables_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def overlaps(a: str, b: str) -> bool:
    """True when two paths name the same location or one lies inside the other."""
    def parts(p: str) -> list[str]:
        p = p[len("file:"):] if p.startswith("file:") else p
        return (os.path.normpath(os.path.abspath(p)) if "://" not in p else p.rstrip("/")).split("/")
    one, other = parts(a), parts(b)
    shared = min(len(one), len(other))
    return one[:shared] == other[:shared]


def refuse_overwriting_input(output_path: str, *input_paths: str) -> None:
    """Refuse to write over, around or into an input: the job would destroy its own source."""
    for src in input_paths:
        if src and overlaps(output_path, src):
            raise ValueError(f"output path {output_path!r} overlaps the input path {src!r}; refusing to overwrite it")
