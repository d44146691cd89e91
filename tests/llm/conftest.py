import pytest
from tokenizers import Tokenizer

from swaymeter.llm.joins import BROADCAST_ROWS_SETTING
from swaymeter.llm.queries import load_training_encoder
from swaymeter.llm.tokens import get_tokenizer_path


@pytest.fixture
def without_broadcasts(spark, setting):
    """Disable broadcast joins so that lookup tables are joined as if they were large."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)


@pytest.fixture(scope="session")
def encoder(spark):
    return load_training_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes a text's reference token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
