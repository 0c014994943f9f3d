import pytest

from gustline.llm.subwords import SubwordTokenizer


@pytest.fixture
def subwords() -> SubwordTokenizer:
    return SubwordTokenizer()
