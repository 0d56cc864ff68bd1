"""Fixtures for the corpus operators."""

import base64
from pathlib import Path

import pytest

from blotter.llm.queries import RANK_FILE, tokenizer_path


@pytest.fixture(scope="session")
def ranks():
    lines = Path(tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
