"""Token ids equal those of the ``tokenizers`` library at its default setting."""

from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import packing


def test_added_tokens_in_a_text_have_one_id(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(packing.vocabulary_file().replace(".tiktoken", ".json"))
    # made up for the test: texts that hold the vocabulary's end mark
    # and runs of white space on which the fast encoder fails
    texts = [" " * 1_000_000 + "x", "a\n" + "\n" * 300_000 + "  b <|endoftext|>", "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "x<|endoftext|", "<|ENDOFTEXT|>"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(list)
    for piece in packing.pack_documents(table).orderBy("doc_id", "start").collect():
        got[piece["doc_id"]] += np.frombuffer(piece["tokens"], "<u4").tolist()
    assert got == {i: [*reference.encode(t, add_special_tokens=False).ids, packing.END_TOKEN]
                   for i, t in enumerate(texts)}
    assert 50256 in got[1] and 50256 in got[2]


@pytest.mark.parametrize("added_tokens", [True, False])
def test_both_encoders_agree(monkeypatch, added_tokens):
    """Made-up texts, each encoded by the fast library and by the thorough one."""
    texts = ["", "  two  spaces \n\n\t\ttabs ", "it's <|endoftext|> über 漢字 123", "x" * 50 + " " * 90 + "y"]
    encode = packing.text_encoder(packing.vocabulary_file(), added_tokens)
    fast = [encode(text) for text in texts]
    monkeypatch.setattr(packing, "LONG_BLANK", 0)
    assert [encode(text) for text in texts] == fast
