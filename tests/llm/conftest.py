import pytest

from tieout.llm.extraction import train_extractor
from tieout.llm.frames import read_table
from tieout.llm.html_examples import generate_example_pages
from tieout.llm.secret_scan import train_secret_tagger


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def tagger(sample_docs):
    return train_secret_tagger(sample_docs)


@pytest.fixture(scope="session")
def extractor(spark):
    return train_extractor(generate_example_pages(spark))
