import pytest

from loadloom.llm.tokenizer import read_tokenizer
from loadloom.operators import joins


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer()


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcast joins to simulate large tables, and treat every duplicate join key as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "SALTS", 2)


@pytest.fixture
def without_python_workers(spark, monkeypatch):
    """Fail any job that would run Python on the executors."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "false")
