import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_dropped string, ids string"


@pytest.fixture()
def make_docs(spark):
    """Documents from texts or (id, text) pairs, with extra columns whose names operators use as well."""
    def make(*texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None if k % 3 else "en", "s", None, "x", "y") for k, (i, t) in enumerate(pairs)], DOCS).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
