import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm import tokenizing
from playtally.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import reference_token_ids

PIECES = [
    *" \n" * 4,
    *"×÷\t\r\x1c\x85\u00a0\u2003'.,1²sSaéÉßµªİΣ中🎲\u0301\x00",
    "'ll",
    "'RE",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(
    max_size=8
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PARTS", 100)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, max_size=6))
    @example(["\n\n", "0"])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)

        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]
        assert actual == [reference_token_ids(name, text, 7).tolist() for text in texts]

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_for_unsupported_pre_tokenizer():
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    config, text = json.dumps(config), "one,two three"

    ids, _ = Encoder(config).encode(pa.array([text]), 0)

    assert ids.tolist() == [*Tokenizer.from_str(config).encode(text).ids, 0]
