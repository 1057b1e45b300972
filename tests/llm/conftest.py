from __future__ import annotations

import tempfile

import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark):
    """The folder for intermediate tables, which a cluster names in spark.checkpoint.dir."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of texts with the columns of documents and one more whose name clashes with a result."""

    def make(texts):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), None) for i, t in texts], schema)

    return make
