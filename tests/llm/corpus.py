"""Small test corpora. All words and sentences are synthetic."""

import random
from functools import cache
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm.tokenizing import get_tokenizer_path
from tests.support import create_dataframe

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "bé",
    "nor",
    "vi",
    "ül",
    "pe",
    "dra",
]
_rng = random.Random(0)
WORDS = list(
    dict.fromkeys(
        [
            "a",
            "of",
            "to",
            *("".join(_rng.choices(_SYLLABLES, k=k)) for k in [1, 2, 3, 4] * 900),
        ]
    )
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))


def generate_text(seed, num_words):
    """Generate text with Zipf-distributed words, periods and capitalized sentences."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    formatters = {0: str.title, 11: "{}.".format}
    return " ".join(formatters.get(i % 12, str)(word) for i, word in enumerate(words))


def mutate_text(text, seed, num_edits):
    """Replace ``num_edits`` random words with placeholders unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 30_000)
# Nulls, blank text, special characters, duplicate rows, duplicate IDs and a very long document.
EDGE_CASE_DOCS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "\x00 É\u00a0é\u2028🎲  <|endoftext|> it's\n\n\n x"),
    (None, generate_text("no id", 70)),
    (None, None),
    *[(2**62, generate_text("twice", 70))] * 2,
    (2**62, generate_text("same id", 70)),
    (-1, LONG_TEXT),
]


def make_documents_df(spark, rows, *extra_cols):
    """Create a three-partition ``(doc_id, text)`` DataFrame. Each extra column holds its own name as a literal."""
    docs = create_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in extra_cols})


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text, eos_token_id):
    """Encode the full text directly with the tokenizer and append ``eos_token_id``."""
    return np.array(
        [
            *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ],
        "<u4",
    )
