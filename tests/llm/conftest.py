import pytest

from voltsift.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder()
