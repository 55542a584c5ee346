import pytest

from jamhouse.llm.corpus import CorpusReader


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return CorpusReader(spark, data_dir)
