"""Reading raw trip files whose layout drifts over time into one table.

Old and new raw files disagree on column types (int against bigint, bigint
against double), on name case and order, on which columns exist, and a few
carry columns nobody else has.  Spark cannot read such files with one schema
(``mergeSchema`` rejects bigint against double, and a double read schema
rejects INT64 data), so files are grouped by their footer layout, each group
is read with one native Parquet scan, conformed with a single ``select`` of
casts, and the groups are unioned by name.  The plan therefore holds one scan
per distinct layout, not one per file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.config import KNOWN_COLUMNS, KNOWN_TYPES, REQUIRED_COLUMNS, SOURCE_FILE
from meterlake.functions import DEFAULT_BROADCAST_ROWS, broadcast_if_small


class LayoutError(ValueError):
    """A raw layout cannot be conformed (name collision or missing column)."""


def normalized_name(name: str) -> str:
    """Lower-case a column name and turn spaces into underscores."""
    return name.lower().replace(" ", "_")


def name_collisions(names: Sequence[str]) -> dict[str, list[str]]:
    """Normalized names shared by more than one original column."""
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(normalized_name(name), []).append(name)
    return {norm: originals for norm, originals in groups.items() if len(originals) > 1}


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; a collision is an error."""
    clashes = name_collisions(df.columns)
    if clashes:
        raise LayoutError(f"columns collide after normalization: {clashes}")
    return df.toDF(*[normalized_name(c) for c in df.columns])


def column_name_report(spark: SparkSession, columns_by_table: dict[str, Sequence[str]]) -> DataFrame:
    """One row per table and original column with its normalized name and collision flag."""
    rows = []
    for table, names in columns_by_table.items():
        clashing = {orig for origs in name_collisions(names).values() for orig in origs}
        for name in names:
            rows.append((table, name, normalized_name(name), name in clashing))
    schema = "table_name string, original_name string, normalized_name string, collides boolean"
    return spark.createDataFrame(rows, schema)


def conform_layout(df: DataFrame, lineage: Column | None = None) -> DataFrame:
    """Conform one layout: normalized names, the known columns cast to their types.

    Known columns missing from the layout become typed nulls so every layout
    has the same known columns; unknown columns pass through unchanged.  The
    ``source_file`` lineage column is kept when present, otherwise taken from
    ``lineage`` (for example the file name from ``_metadata``).
    """
    df = normalize_names(df)
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise LayoutError(f"required columns missing from a layout: {missing}")
    types = dict(df.dtypes)
    cols: list[Column] = []
    for name in KNOWN_COLUMNS:
        target = KNOWN_TYPES[name]
        if name not in present:
            cols.append(F.lit(None).cast(target).alias(name))
        elif types[name] == target:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(target).alias(name))
    extras = [c for c in df.columns if c not in KNOWN_TYPES and c != SOURCE_FILE]
    cols.extend(F.col(c) for c in extras)
    if SOURCE_FILE in present:
        cols.append(F.col(SOURCE_FILE).cast("string").alias(SOURCE_FILE))
    elif lineage is not None:
        cols.append(lineage.alias(SOURCE_FILE))
    return df.select(*cols)


def union_layouts(conformed: Sequence[DataFrame]) -> DataFrame:
    """Bag union by name; a column missing from a layout is null for its rows.

    Output order: the known columns, then unknown columns in order of first
    appearance, then ``source_file``.
    """
    if not conformed:
        raise LayoutError("no layouts to union")
    order: list[str] = []
    for df in conformed:
        for c in df.columns:
            if c not in order:
                order.append(c)
    extras = [c for c in order if c not in KNOWN_TYPES and c != SOURCE_FILE]
    final = list(KNOWN_COLUMNS) + extras + ([SOURCE_FILE] if SOURCE_FILE in order else [])
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*final)


def scan_evolving(layouts: Iterable[DataFrame]) -> DataFrame:
    """Conform each layout and union them into one trip table."""
    return union_layouts([conform_layout(df) for df in layouts])


def empty_conformed(spark: SparkSession) -> DataFrame:
    """A conformed trip table with no rows (the known columns and ``source_file``)."""
    fields = ", ".join(f"{name} {KNOWN_TYPES[name]}" for name in KNOWN_COLUMNS)
    return spark.createDataFrame([], f"{fields}, {SOURCE_FILE} string")


def scan_evolving_conformed(conformed: Sequence[DataFrame]) -> DataFrame:
    """Union layouts that are already conformed (for example by :func:`read_layout_groups`)."""
    return union_layouts(list(conformed))


def restrict_to_files(
    trips: DataFrame,
    files: DataFrame,
    name_column: str = "file_name",
    file_count: int | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Keep trips whose ``source_file`` names one of ``files``.

    With the names already known (a bounded list) this is an ``IN`` filter
    that Spark pushes into the Parquet scan.  Otherwise it is a left semi
    join whose file list is broadcast when its size is known (``file_count``)
    or checked to be small, so the trip rows are filtered where they are
    read; a larger list falls back to a shuffled semi join.
    """
    if names is not None:
        return trips.where(F.col(SOURCE_FILE).isin(names))

    # A semi join keeps each trip once however often its file is listed, so
    # the list needs no de-duplication (and no shuffle) before the broadcast.
    names = files.select(F.col(name_column).alias("_file_name"))
    if file_count is not None and file_count <= DEFAULT_BROADCAST_ROWS:
        names = F.broadcast(names)
    elif file_count is None:
        names = broadcast_if_small(names)
    return trips.join(names, F.col(SOURCE_FILE) == F.col("_file_name"), how="left_semi")


# --- real folders: group files by footer layout --------------------------------

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _footer_reader():
    """Per-task footer reader; self-contained so executors need only pyarrow."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def open_input(path: str):
            if "://" in path or path.startswith("file:"):
                uri = path if "://" in path else "file://" + path[5:]
                uri = "s3" + uri[3:] if uri.startswith(("s3a:", "s3n:")) else uri
                fs, inner = pafs.FileSystem.from_uri(uri)
                return fs.open_input_file(inner)
            return pafs.LocalFileSystem().open_input_file(path)

        def footer(path: str):
            with open_input(path) as handle:
                try:
                    meta = pq.ParquetFile(handle).metadata
                    schema = meta.schema.to_arrow_schema()
                    return "|".join(f"{f.name}:{f.type}" for f in schema), int(meta.num_rows), None
                except (pa.ArrowInvalid, OSError) as exc:
                    # A damaged footer is reported; a failed read is raised, so that the task runs again.
                    if isinstance(exc, OSError) and "deserialize" not in str(exc):
                        raise
                    return None, None, f"{type(exc).__name__}: {exc}"[:500]

        for batch in batches:
            out = [(p, *footer(p)) for p in batch["file_path"]]
            yield pd.DataFrame(out, columns=["file_path", "layout", "rows", "error"])

    return read


def footer_layouts(files: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Read every file's footer on the executors: (file_path, layout, rows, error).

    Files are spread over tasks so that a folder of many files is inspected in
    parallel; only footers are read, never data pages.  ``error`` is set for
    files that are no valid Parquet; a file that cannot be reached fails the job.
    """
    paths = files.select(F.col(path_column).alias("file_path"))
    n = max(1, paths.sparkSession.sparkContext.defaultParallelism)
    return paths.repartition(n).mapInPandas(_footer_reader(), FOOTER_SCHEMA)


def read_layout_groups(
    spark: SparkSession, footers: DataFrame, skip_corrupt_pages: bool = False
) -> tuple[list[DataFrame], DataFrame]:
    """One conformed DataFrame per distinct readable layout, and the unreadable files.

    Only the list of paths per layout comes to the driver, which is what any
    Spark file scan needs to plan its splits.  A file whose footer reads but
    whose data pages are damaged fails the scan, unless ``skip_corrupt_pages``
    asks Spark to skip the rest of such a file.
    """
    readable = footers.where(F.col("error").isNull()).select("file_path", "layout")
    groups: dict[str, list[str]] = {}
    for row in readable.toLocalIterator():
        groups.setdefault(row["layout"], []).append(row["file_path"])
    layouts = []
    for layout in sorted(groups):
        reader = spark.read.option("ignoreCorruptFiles", "true") if skip_corrupt_pages else spark.read
        df = reader.parquet(*sorted(groups[layout]))
        layouts.append(conform_layout(df, lineage=F.col("_metadata.file_name")))
    skipped = footers.where(F.col("error").isNotNull()).select("file_path", "error")
    return layouts, skipped
