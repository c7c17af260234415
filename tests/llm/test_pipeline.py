"""The whole pipeline, and jobs over folders of tables, on documents made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from freqmoments.llm import queries, tokens

ROWS = 900


def ids_of(text):
    return tokens.ids_of(tokens.load(queries.vocabulary()), text or "")


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Prose, a quarter of it shouted lists (poor), a fifth with planted insults (toxic), some copied."""
    pick = random.Random(12)
    words = ["".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    docs, labels = [], []
    for i in range(ROWS):
        text = [pick.choice(words) for _ in range(pick.randint(60, 200))]
        if i % 5 == 0:
            for _ in range(len(text) // 12):
                text[pick.randrange(len(text))] = pick.choice(["grobnik", "Gr0bnik!", "vumpel"])
        docs.append((i, " | ".join(text).upper() if i % 4 == 0 else " ".join(text) + "."))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    copied = [i for i in range(ROWS) if i % 4 and i % 5][:40]
    docs += [(ROWS + i, docs[i][1] if i % 2 else docs[i][1].replace(" ", "  ")) for i in copied]
    long = " ".join(pick.choice(words) for _ in range(9000)) + "."
    docs += [(5000, None), (5001, ""), (5002, long), (5002, long)]
    folder = tmp_path_factory.mktemp("tables")
    pd.DataFrame(docs, columns=["doc_id", "text"]).assign(lang="xx", source="s", n_chars=0, start="clash").to_parquet(folder / "documents.parquet")
    pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]).to_parquet(folder / "labels.parquet")
    return str(folder), docs, copied


def test_pipeline_keeps_clean_documents_once(spark, folder):
    path, docs, copied = folder
    pieces = [r.asDict() for r in corpus_pipeline.run(spark, path).collect()]
    texts, kept = dict(docs), {p["doc_id"] for p in pieces}
    clean = {i for i in range(ROWS) if i % 4 and i % 5}
    assert len(kept & clean) > 0.97 * len(clean)
    assert len({i for i in kept if i < ROWS} - clean) < 0.03 * ROWS
    assert not {ROWS + i for i in copied if i in kept} & kept
    for doc in kept:
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        ids, at = [*ids_of(texts[doc]), queries.SEPARATOR], 0
        for piece in own:
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(packed(ids[at : at + piece["length"]]))
            at += piece["length"]
        assert at == len(ids)
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= queries.SEQUENCE


def test_each_stage_takes_odd_and_empty_tables(spark, folder):
    path, _, _ = folder
    docs = queries.table(spark, path, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), path).count() == 0, name
        some = stage(spark, docs.where("doc_id >= 5000 or doc_id < 3"), path)
        assert name == "packing" or some.columns == docs.columns


def test_round_trip_equals_the_library(spark, folder):
    path, docs, _ = folder
    found = {r.doc_id: r for r in queries.encoded_round_trip(spark, path).collect()}
    for doc, text in docs[::50] + docs[-4:]:
        ids = ids_of(text)
        decoded = tokens.load(queries.vocabulary()).decode(ids, skip_special_tokens=False)
        assert (found[doc].n_tokens, found[doc].ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert found[doc].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
