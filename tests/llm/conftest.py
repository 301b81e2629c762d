"""Helpers to build small document tables in tests."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
# Python workers import the library from here
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture
def docs_of(spark):
    """Makes a documents table of (doc_id, text) pairs, with columns whose names operators might use themselves."""
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]

    def made(rows, source="host"):
        full = [(key, text, "en", source if isinstance(source, str) else source[i], len(text or ""), -1) for i, (key, text) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, length long").repartition(3)

    return made
