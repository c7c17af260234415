import os

import numpy as np
from freqmoments.llm import frames, token_files, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_in_order_and_by_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 60)
    texts = {i: " ".join(["word", "Hello", str(i)] * (i % 9)) for i in range(3, 400)} | {3: None, 4: "", 900: "long " * 5000}
    rows = [(i, t, i) for i, t in texts.items()] + [(7, texts[7], 0)]
    folder = frames.shared_folder(spark)
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(5), folder, PATH, 1)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted([*texts, 7])
    start = 0
    for row in found:
        want = tokens.ids_of(tokens.load(PATH), texts[row.doc_id] or "") + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    some = token_files.read(spark, folder, [7, 900, 5000]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in (7, 900))


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), (1, "b")], "doc_id long, text string")
    for frame, want in ((docs, [None, None, 1]), (docs.limit(0), [])):
        folder = frames.shared_folder(spark)
        token_files.write(frame, folder, PATH, 1)
        found = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == want
