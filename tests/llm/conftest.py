import pytest
import tiktoken

from chartferry.llm.bpe import Tokenizer
from chartferry.llm.pieces import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def merging_encoder(tokenizer):
    """Return an independent reference encoder that applies BPE merges over the same vocabulary."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return data_dir / "sf0.01"
