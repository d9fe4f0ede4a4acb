import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lares.llm.tokens import ROWS, TextEncoder, few_rows, tokenizer_file

# Texts with odd white space, marks and scripts, made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "word",
    "Two words.",
    " leading and trailing ",
    "double  space, and\n\nempty lines\n",
    "tabs\tand\x0bothers\x0c \r\n here",
    "no break   wide　space",
    "don't we'll I'm 'tis o'clock' s",
    "Größe ÇA ΣΑΣ İstanbul é ño 12 345,6 a1b2",
    "marks!! (x), [y]; 'z': \"q\"? ... a|b |",
    "separators \x01 and \x02 inside\x1c text",
    "<|endoftext|> is a token",
    "a <|endoftext|>  b<|startoftext|>c <|ENDOFTEXT|> 1",
    "日本語 テスト。 한국어 🙂🙂 x🙂.",
    "long " * 5000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_plain_encoding(name):
    plain = Tokenizer.from_file(tokenizer_file(name))
    found = TextEncoder(tokenizer_file(name)).encode(TEXTS * 2)
    for text, ids in zip(TEXTS * 2, found):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_marks_after_a_word_need_no_new_encoding():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    expected = encoder.tokenizer.encode("some$$$ words").ids
    encoder.encode(["some words", "other$$$"])
    encoder.tokenizer = None
    assert np.frombuffer(encoder.encode(["some$$$ words"])[0], "<u4").tolist() == expected


def test_a_large_batch_is_encoded_in_parts():
    sizes = [2 * ROWS + 1, 0, 1]
    batches = [pa.record_batch([pa.array(range(size), "int64")], ["doc_id"]) for size in sizes]
    parts = list(few_rows(iter(batches)))
    assert [len(part) for part in parts] == [ROWS, ROWS, 1, 1]
    assert pa.Table.from_batches(parts) == pa.Table.from_batches(batches)
