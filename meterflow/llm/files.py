"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import pyarrow.fs as fs
from pyspark import TaskContext


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """A new file in the folder and its address.

    The name holds the task attempt, so a task that runs again never touches the file of a lost
    attempt; readers go by the addresses that successful tasks return.
    """
    context = TaskContext.get()
    uri = f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}{suffix}"
    system, path = _locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A file opened for reading at any position."""
    system, path = _locate(uri)
    return system.open_input_file(path)
