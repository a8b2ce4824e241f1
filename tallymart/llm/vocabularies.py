"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MAX_FILE_BYTES = 128 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file from the driver, so executors do not need a local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
