"""Inbound order files: listing rows with raw bytes, read as documents.

An inbound listing can hold the same file twice (identical rows) and files
that are not order texts.  Only names ending in ``.txt`` (case-sensitive)
are order documents; names starting with ``_`` or ``.`` and empty files are
kept, unlike Spark's own file sources, which skip them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import decode_utf8, is_blank, normalize_newlines
from orderlens.session import require_checkpoint_dir

FILES_AT_ONCE = 64


def order_file_rows(files: DataFrame) -> DataFrame:
    """Listing rows of ``.txt`` files, one per ``file_id``.

    Repeated listing rows are identical, so keeping any one of them is
    exact.  The filter is pushed into the Parquet scan; the de-duplication
    shuffles by ``file_id``, which later per-file joins reuse.
    """
    return files.filter(F.col("file_name").endswith(".txt")).dropDuplicates(["file_id"])


def documents(files: DataFrame) -> DataFrame:
    """Decoded order documents with their listing columns.

    Columns: ``file_id, folder, source, modified_at, text``.
    """
    return decoded(order_file_rows(files))


def decoded(files: DataFrame) -> DataFrame:
    """Like :func:`documents`, for rows that are known to be distinct ``.txt`` files."""
    return files.select(
        "file_id",
        "folder",
        F.col("file_name").alias("source"),
        "modified_at",
        decode_utf8(F.col("content")).alias("text"),
    )


def read_order_files(files: DataFrame) -> DataFrame:
    """One row per ``.txt`` file: ``file_id, folder, source, document_content``.

    Content is decoded as UTF-8 with invalid bytes replaced by U+FFFD, one
    leading byte-order mark removed and CRLF turned into LF.
    """
    return documents(files).select(
        "file_id", "folder", "source", F.col("text").alias("document_content")
    )


def quarantine_bad_files(files: DataFrame) -> DataFrame:
    """Files that cannot be read as order documents, with the first reason.

    Reasons, in order: ``not_txt`` (name does not end in ``.txt``),
    ``invalid_utf8`` (bytes are not valid UTF-8), ``empty`` (nothing but
    white space).  Columns: ``file_id, file_name, reason, content``; the raw
    bytes are kept so a quarantine table can be replayed.
    """
    distinct = files.dropDuplicates(["file_id"])
    raw = distinct["content"].cast("string")
    reason = (
        F.when(~F.col("file_name").endswith(".txt"), F.lit("not_txt"))
        .when(~F.is_valid_utf8(raw), F.lit("invalid_utf8"))
        .when(is_blank(normalize_newlines(raw)), F.lit("empty"))
    )
    return (
        distinct.select("file_id", "file_name", reason.alias("reason"), "content")
        .filter(F.col("reason").isNotNull())
    )


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """What lies below ``root``: ``folder, name, is_folder, length, modified``.

    Folders are listed level by level, those of one level in parallel.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = FileSystem.from_uri(root)
        for rows in batches:
            for folder in rows["folder"]:
                found = store.get_file_info(FileSelector(f"{top}/{folder}" if folder else top))
                yield pd.DataFrame(
                    [(folder, f.base_name, f.type == FileType.Directory, f.size or 0, f.mtime_ns // 1000) for f in found],
                    columns=["folder", "name", "is_folder", "length", "modified"],
                )

    require_checkpoint_dir(spark)
    levels, folders = [], spark.createDataFrame([("",)], "folder string")
    while not levels or not folders.isEmpty():
        level = folders.repartition("folder").mapInPandas(
            children, "folder string, name string, is_folder boolean, length long, modified long"
        ).checkpoint()
        levels.append(level)
        folders = level.filter("is_folder").select(
            F.when(F.col("folder") == "", F.col("name")).otherwise(F.concat_ws("/", "folder", "name")).alias("folder")
        )
    return reduce(DataFrame.unionByName, levels)


def read_text_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.txt`` file below ``root`` as one listing row, whatever its name.

    Spark's own file sources skip names that start with ``_`` or ``.``, so the
    executors list and read the files themselves.  ``root`` is an absolute path
    or a URI that Arrow can open, and all executors must see it.  Columns follow
    the listing table: ``folder`` is relative to ``root`` (empty for ``root``
    itself) and ``file_id`` is a hash of the path below it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = FileSystem.from_uri(root)

        def content(path: str) -> bytes:
            with store.open_input_file(f"{top}/{path}") as file:
                return file.read()

        for rows in batches:
            for at in range(0, len(rows), FILES_AT_ONCE):
                some = rows.iloc[at : at + FILES_AT_ONCE]
                yield some.assign(content=[content(path) for path in some["path"]])

    path = F.when(F.col("folder") == "", F.col("name")).otherwise(F.concat_ws("/", "folder", "name"))
    files = _entries(spark, root).filter(~F.col("is_folder") & F.col("name").endswith(".txt")).select(
        "folder", F.col("name").alias("file_name"), "length", "modified", path.alias("path")
    )
    # Folders differ in size; their files are dealt out evenly before they are read.
    dealt = files.repartition("path")
    schema = "folder string, file_name string, length long, modified long, path string, content binary"
    return dealt.mapInPandas(read, schema).select(
        F.xxhash64("path").alias("file_id"), "folder", "file_name",
        F.timestamp_micros("modified").cast("timestamp_ntz").alias("modified_at"), "length", "content",
    )
