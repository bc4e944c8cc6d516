"""File access for Python tasks on executors, which cannot use the Hadoop FileSystem API."""

from __future__ import annotations

import re

from pyarrow import fs as arrow_fs

from seriesflow.session import pickle_module_by_value

pickle_module_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
