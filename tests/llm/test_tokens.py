"""Encoding by pieces gives what the tokenizer gives for whole texts."""

import random

import numpy as np
import pytest

from hushwire.llm.tokens import PieceEncoder, tokenizer_file

# Made-up snippets that stress the places where pieces are cut and put together.
SNIPPETS = ["Word", "été", "Œuvre", "İstanbul", "don't", "it's.\nIt", "a_b", "#tag", "x=1", "3.14", "end.\n", "\n", "\n\n", "\t", " ",
            "é", "a\ńb", "'s", "...", "***", "<|", "漢字", "ß,", "\nNew", "one\ntwo", "\r\n", " ", "", "ª", "ÿ~", "😀!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_equal_whole_texts(name):
    encoder, dice = PieceEncoder(tokenizer_file(name)), random.Random(5)
    texts = ["", *SNIPPETS, *(dice.choice(["", " "]).join(dice.choices(SNIPPETS, k=dice.randint(2, 9))) for _ in range(5000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, encoder.dtype).tolist() == whole, repr(text)
