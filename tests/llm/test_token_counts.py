import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mentionkit.llm.token_counts import TokenCounter, character_classes, run_machine

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    COUNTER = TokenCounter(file.read())
PARTS = ["'", "s", "re", "r", "v", "'ll", "l", " ", "  ", "\n", "\t", "\x85", "\x1c", "\0", "É", "²", "漢", "😀", "!", "<|endoftext|>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=20)), max_size=8))
def test_counts_equal_the_library(texts):
    expected = [len(found.ids) for found in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    assert COUNTER.count([text.encode() for text in texts]).tolist() == expected


def test_chunk_length_does_not_matter():
    kinds = character_classes()[[ord(char) for char in "It's  we'll\n\n go 12'ers   " * 40]]
    assert all((run_machine(kinds, chunk) == run_machine(kinds, 4096)).all() for chunk in (1, 7, 64))


def test_long_pieces_and_repeated_letters():
    texts = ["x" * 30_000, "ab" * 9_999 + "a", "aaaab" * 4_000, "\u0301e" * 3_000]
    expected = [len(found.ids) for found in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    assert COUNTER.count([text.encode() for text in texts]).tolist() == expected
