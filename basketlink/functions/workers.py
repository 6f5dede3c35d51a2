"""Make this package importable in the Python workers of a cluster."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame

import basketlink

# Archives by application; each folder goes when the program ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(data: DataFrame) -> None:
    """Hand the package's code to the workers of ``data``'s session, once per application.

    Spark serves the archive from the driver, so workers need no installed copy.
    """
    context = data.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        folder = tempfile.TemporaryDirectory(prefix="basketlink-code-")
        package = Path(basketlink.__file__).parent
        context.addPyFile(shutil.make_archive(f"{folder.name}/basketlink", "zip", package.parent, package.name))
        _shipped[context.applicationId] = folder
