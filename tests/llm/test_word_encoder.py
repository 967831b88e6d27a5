"""Words looked up by hash give the ids that the tokenizer gives for whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm import token_files


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_files.WordEncoder(file.read(), end_id=2)


def texts_of(count):
    """Random strings of letters, stops, spaces and characters that change when they are lower-cased or composed."""
    chance = random.Random(5)
    letters = "aAbBzZ.,;:!?*#$%&|  \n\t-'(1éÉΣσςİıǅß́가中　​ﬁ😀"
    return ["".join(chance.choices(letters, k=chance.randint(0, 14))) for _ in range(count)]


def test_ids_equal_those_of_whole_texts(encoder, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3_000)
    texts = texts_of(8_000)
    for low in range(0, len(texts), 1_000):
        some = texts[low : low + 1_000]
        ids, at = encoder.encode(pa.array(some))
        wanted = [x.ids + [2] for x in encoder.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == wanted


def test_null_empty_and_no_texts(encoder):
    ids, at = encoder.encode(pa.array([None, "", " \n"]))
    assert ids.tolist() == [2, 2, 2] and at.tolist() == [0, 1, 2, 3]
    ids, at = encoder.encode(pa.array([], pa.string()))
    assert ids.dtype == np.uint32 and not len(ids) and at.tolist() == [0]
