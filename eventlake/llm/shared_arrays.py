"""Sending numpy arrays to executors as one file that tasks memory-map.

The file is written to the shared work folder and every executor fetches it
once; its Python workers then map the same pages instead of each holding a copy.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from eventlake.session import new_run_folder

ALIGN = 64


def share_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Ship ``arrays`` to all executors; returns the name to open them by."""
    folder, name = new_run_folder(spark, "arrays"), f"{uuid.uuid4().hex}.arrays"
    place = urlparse(folder)
    if place.scheme in ("", "file"):
        store, path = fs.LocalFileSystem(), place.path
    else:
        store, path = fs.FileSystem.from_uri(folder)
    layout = json.dumps({key: [a.dtype.str, list(a.shape)] for key, a in arrays.items()}).encode()
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(len(layout).to_bytes(8, "little") + layout)
        at = 8 + len(layout)
        for array in arrays.values():
            out.write(bytes(-at % ALIGN))
            out.write(np.ascontiguousarray(array).data)
            at += -at % ALIGN + array.nbytes
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def open_arrays(name: str) -> dict[str, np.ndarray]:
    """Map the arrays shared as ``name``; called inside a task."""
    path = SparkFiles.get(name)
    with open(path, "rb") as file:
        size = int.from_bytes(file.read(8), "little")
        layout = json.loads(file.read(size))
    at, arrays = 8 + size, {}
    for key, (kind, shape) in layout.items():
        at += -at % ALIGN
        empty = 0 in shape
        arrays[key] = np.zeros(shape, kind) if empty else np.memmap(path, kind, "r", at, tuple(shape))
        at += 0 if empty else arrays[key].nbytes
    return arrays
