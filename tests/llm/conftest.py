import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source), with clashing extra columns."""
    def make(rows):
        rows = [(*r, None, "en", 0, 0.5, b"x", "old")[:8] if len(r) == 2 else (*r, "en", 0, 0.5, b"x", "old")
                for r in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, "
                                           "n_chars bigint, score double, ids binary, component_id string")
    return make
