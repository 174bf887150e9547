"""Opening files by the paths that Spark gives, from inside tasks."""

from __future__ import annotations

import re
import sys

from pyarrow import fs as pafs
from pyspark import cloudpickle

# Tasks need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
