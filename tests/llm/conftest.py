import pytest


@pytest.fixture
def texts(frame):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda *pairs: frame("doc_id long, text string", *pairs)
