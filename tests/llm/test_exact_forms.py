"""Token ids as the tokenizer gives them for whole texts, and surrogates that always differ."""

import os
import random

import numpy as np

from quarry.llm import packing, surrogates


def test_words_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    whole, words, r = Tokenizer.from_file(path), packing.WordCache(path), random.Random(2)
    parts = ["<|endoftext|>", "<|endoftext|", " ", "  ", "\n", "a", "Word's", "é", "12", "\x1c", " ", "|>"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 9)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_surrogates_differ_and_stay_apart():
    """All made-up names of two letters, with a first name and alone."""
    short = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    for key in range(20):
        names = surrogates.Surrogates(bytes([key]))
        made = [names.of(surrogates.SURNAME, x) for x in short]
        assert sorted(made) == sorted(short) and all(a != b for a, b in zip(made, short))
        assert [names.of(surrogates.NAME, f"Anna {x}").split(" ")[1] for x in short] == made
    assert names.of(surrogates.SURNAME, "ÉØ") == "ÉØ"
