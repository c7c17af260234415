import os
import random

import numpy as np
import pytest
from freqmoments.llm import tokens, tree
from tokenizers import Tokenizer, models, pre_tokenizers

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up fragments that are awkward to cut: marks, contractions, long runs.
FRAGMENTS = ["the ", "ing", "'s", "'", "re ", "!!", "...", "é", "é", "́", " ", "\n", "9", "ß", "İ", "Σ", "漢字", "🙂", "<|endoftext|>", "aaaaaaaa", "tion", "Qu", "ʼ", "각"]


def direct(text):
    return tokens.load(PATH).encode(text, add_special_tokens=False)


@pytest.mark.parametrize("seed", range(300))
def test_joined_parts_equal_one_encoding(seed):
    pick = random.Random(seed)
    some = pick.sample(FRAGMENTS, pick.randint(1, 8))
    text = "".join(pick.choice(some) for _ in range(pick.randint(0, 400)))
    parts = [tree.encode_part(tokens.load(PATH), t) for t in tree.halves(text, pick.choice([7, 50, 200]))]
    found, want = tree.join_all(tokens.load(PATH), parts), direct(text)
    assert found.ids.tolist() == want.ids
    assert list(zip(found.start.tolist(), found.end.tolist())) == want.offsets


@pytest.mark.parametrize("seed", range(50))
def test_words_are_encoded_as_in_one_call(seed):
    pick = random.Random(seed)
    text = "".join(pick.choice(FRAGMENTS) for _ in range(200))
    assert np.frombuffer(tokens.encoder(PATH).encode(text), "<u4").tolist() == direct(text).ids


def test_words_are_remembered_without_the_marks_after_them():
    coder, text = tokens.WordEncoder(PATH), "cat### Dog### été&&& a%$! it!!"
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == direct(text).ids
    assert {"cat", "dog", "été", "###"} <= coder.known.keys()


def test_vocabularies_that_keep_capitals(tmp_path):
    """A small vocabulary written by hand."""
    letters = dict.fromkeys("HWhwelord!,é") | {"He": 0, "he": 0, "ll": 0, "Wo": 0}
    model = models.BPE({t: i for i, t in enumerate(letters)}, [("H", "e"), ("h", "e"), ("l", "l"), ("W", "o")])
    small = Tokenizer(model)
    small.pre_tokenizer = pre_tokenizers.Whitespace()
    path = str(tmp_path / "cased.json")
    small.save(path)
    text = "Hello World hello, world! Hé HELLO\nWorld"
    assert np.frombuffer(tokens.encoder(path).encode(text), "<u4").tolist() == small.encode(text).ids
    assert tokens.encoder(PATH).plain is tokens.PLAIN


def test_documents_of_all_lengths(spark):
    long = "".join(random.Random(1).choice(FRAGMENTS) for _ in range(3000))
    rows = [(1, None), (2, ""), (3, "Hello, world's"), (4, long), (4, long), (None, long[::-1]), (5, "x" * 900)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string")
    coded = tree.encode_documents(docs, PATH, size=500)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in coded.collect()]
    want = [(i, e.ids, tokens.load(PATH).decode(e.ids, skip_special_tokens=False)) for i, t in rows for e in [direct(t or "")]]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert tree.encode_documents(docs.limit(0), PATH).count() == 0
