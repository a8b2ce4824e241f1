"""Track the position of each row in its source files."""

from __future__ import annotations

import os.path
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "_position"


def file_position(scan_df: DataFrame) -> Column:
    """Return a sort key that orders rows by file name, then by position within the file.

    Spark's row IDs alone are not enough, because it assigns files and splits to tasks by size.
    """
    return F.struct(
        file_sort_key(scan_df).alias("file"),
        F.expr("_metadata.file_block_start AS split"),
        F.expr("monotonically_increasing_id() AS row"),
    )


def file_sort_key(scan_df: DataFrame) -> Column:
    """Return a compact string key that sorts the input files by name.

    The key is stored on every row, so when all files share a directory it is trimmed to the
    substring that distinguishes their names.
    """
    path_parts = [path.rpartition("/") for path in scan_df.inputFiles()]
    if len({directory for directory, _, _ in path_parts}) != 1:
        return F.expr("_metadata.file_path")
    file_names = sorted(name for _, _, name in path_parts)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise(file_names)
    ] or [0]
    start = min(prefix_lengths)
    end = max(prefix_lengths)
    return F.expr(f"substring(_metadata.file_name, {start + 1}, {end - start + 1})")
