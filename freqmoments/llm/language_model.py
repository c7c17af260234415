"""How probable texts are under a corpus: by word counts, and by an attention model.

The corpus is read twice: once to count its words, once to turn each text into
subword ids, which are stored. Counts, training and scores then work on those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.llm import attention, tokens
from freqmoments.llm.frames import settled, shared_folder
from freqmoments.llm.tree import in_steps

#: Words that every task may know the counts of. A word is common if it holds more than one
#: part in so many of all tokens, so there can't be more; the counts of others are joined.
COMMON = 500_000
#: Passes in which the attention is trained, each over another part of the texts. After each,
#: the weights that the tasks came to are averaged.
ROUNDS = 3
#: Ids counted in one batch, about.
CHUNK = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, between ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """`word` and `count` over the column `text`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(words_of(text))
            yield pd.DataFrame({"word": list(found), "count": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def total_of(rows: DataFrame, function: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over `ids` of all rows of `function`, which gives `size` counts for some texts' ids."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for low, high in runs(batch["ids"]):
                total += function([unpacked(i) for i in batch["ids"].iloc[low:high]])
        yield pd.DataFrame({"at": np.flatnonzero(total), "n": total[total > 0]})

    found = rows.select("ids").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["at"]] = found["n"]
    return out


def runs(ids: pd.Series) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `CHUNK` ids together."""
    part = (ids.str.len().cumsum() // (4 * CHUNK)).to_numpy()
    edges = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
    return zip(edges, edges[1:])


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4")


def fit(rows: DataFrame, size: int) -> tuple[attention.Vocabulary, attention.Model]:
    """The model of the texts in `rows`: `ids`, all below `size`, and `part`, from 0 to `ROUNDS` - 1."""
    counts = total_of(rows, lambda texts: np.bincount(np.concatenate(texts), minlength=size), size)
    words = attention.vocabulary(counts)
    group = words.group

    def neighbours(texts: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([attention.pairs(t, group) for t in texts]), minlength=attention.GROUPS * size)

    words, groups = attention.with_neighbours(words, total_of(rows, neighbours, attention.GROUPS * size))
    model = attention.start(groups)
    for turn in range(ROUNDS):
        model = trained(rows.where(F.col("part") == turn), group, model)
    return words, model


def trained(rows: DataFrame, group: np.ndarray, model: attention.Model) -> attention.Model:
    """`model` after one pass over the ids in `rows`, whose groups are in `group`: every task
    trains by itself, and the weights are averaged by the windows that they saw."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, seen = attention.train(model, (group[unpacked(i)] for batch in batches for i in batch["ids"]))
        if seen:
            yield pd.DataFrame({"at": np.arange(len(found.weights)), "weight": found.weights.astype(float) * seen, "seen": seen})

    sums = rows.select("ids").mapInPandas(learn, "at int, weight double, seen long").groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight"))
    found = sums.toPandas()
    if found.empty:
        return model
    return attention.Model(model.follows, found.sort_values("at")["weight"].to_numpy(np.float32))


def score_ids(ids: Column, words: attention.Vocabulary, model: attention.Model) -> Column:
    """Double column: the logarithm (base 10) of each text's probability by its ids."""

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = []
            for low, high in runs(batch):
                texts = [unpacked(i) for i in batch.iloc[low:high]]
                groups = [words.group[t] for t in texts]
                shares = np.array([words.share_after[attention.before(g), t].sum(dtype=float) for g, t in zip(groups, texts)])
                parts.append(attention.log_chances(model, groups) + shares)
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return apply(ids)


def score(docs: DataFrame, training: Column, path: str) -> DataFrame:
    """How probable each text of `docs` is, learning from the rows where `training` holds.

    Per row: `doc_id`, `held_out` (not learned from), `n_tokens` (words and one end),
    `n_known` (those that occur in training texts), `train_tokens`, `base_score`
    (the logarithm of the text's probability by word counts, each word counted once
    more) and `score` (the same by the attention model over the ids that the
    vocabulary file at `path` gives).

    Null texts count as empty: only their end is scored. Repeated rows and null ids
    stay. Without training texts every base score is 0 and the model knows nothing:
    all groups of ids are alike to it. Other columns aren't read.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training")
    counts, ends = settled(word_counts(learned)), learned.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    total, distinct = total + ends, distinct + bool(ends)
    is_common = F.col("count") * COMMON > total
    common = {bytes(word): log10(n + 1) for word, n in counts.where(is_common).collect()}
    size = tokens.load(path).get_vocab_size() + 1

    @F.pandas_udf("n_tokens long, n_known long, logs double, others array<binary>, times array<int>, ids binary")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        end = np.array([size - 1], "<u4").tobytes()
        for texts in in_steps(batches):
            rows = []
            for text in texts:
                words = words_of(text)
                found = list(map(common.get, words))
                others = Counter([word for word, log in zip(words, found) if log is None])
                known, logs = len(words) - others.total() + (ends > 0), log10(ends + 1) + sum(filter(None, found))
                ids = tokens.encoder(path).encode(text or "") + end
                rows.append((len(words) + 1, known, logs, list(others), list(others.values()), ids))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "others", "times", "ids"])

    part = F.when(F.col("training"), F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).cast("int")).otherwise(-1)
    read_once = docs.select(
        "doc_id", (~F.col("training")).alias("held_out"), F.monotonically_increasing_id().alias("row"), read("text").alias("read"), part.alias("part")
    ).select("doc_id", "held_out", "row", "read.*", "part")
    folder = shared_folder(docs.sparkSession)
    read_once.write.partitionBy("part").parquet(folder, compression="zstd")
    rows = docs.sparkSession.read.schema(read_once.schema).parquet(folder)

    words, model = fit(rows.where("part >= 0"), size)
    rare = rows.select("row", F.explode(F.arrays_zip("others", "times")).alias("o")).select("row", F.col("o.others").alias("word"), F.col("o.times").alias("n"))
    rare = rare.join(counts.where(~is_common), "word")
    sums = rare.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more_logs"))
    scored = rows.select("row", "doc_id", "held_out", "n_tokens", "n_known", "logs", score_ids(F.col("ids"), words, model).alias("score"))
    return scored.join(sums, "row", "left").fillna(0, ["more_known", "more_logs"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        "score",
    )
