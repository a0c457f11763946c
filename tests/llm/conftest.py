import os
from pathlib import Path

import pytest

from tests.llm.support import LARGE_SCALE_CONF
from tests.support import configured


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabularies", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_at_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield
