"""What each text filter costs, in every order in which the filters could run.

A document's outcome depends only on the set of filters that it fails: its mask.
Each mask has one big integer whose 64-bit fields say what happens to such a
document at every step of every order. Counts of documents times their masks'
integers, summed, therefore hold the counts of all steps at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filters: too few words, too repetitive, too many capitals, markup, copy of another text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
ORDERS = ["".join(p) for p in permutations(FILTERS)]
#: The filter of each step, all orders in a row.
STEPS = "".join(ORDERS)
#: What a field counts at a step.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
#: Bytes of a field. A table has fewer than 2**63 documents, so no field reaches the next.
FIELD = 8

WORD = r"[^\x20\x09-\x0D]+"
RESULT = "part string, filter_order string, step int, " + ", ".join(
    f"{name} long" for name in (*OUTCOMES, "good_lost", "toxic_lost", "shapley")
)


def failures(text: Column) -> Column:
    """The mask of the filters A to D that `text` fails: bit 0 for A, and so on."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals > MOST_CAPITALS * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return functools.reduce(Column.bitwiseOR, (F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)))


@functools.cache
def outcomes(mask: int) -> int:
    """The integer of `mask`: field `step * len(OUTCOMES) + outcome` is 1 where that happens."""
    fields = np.zeros((len(STEPS), len(OUTCOMES)), f"<u{FIELD}")
    for at, name in enumerate(STEPS):
        earlier = STEPS[at - at % len(FILTERS) : at]
        fails, gone = failed(mask, name), any(failed(mask, e) for e in earlier)
        fields[at] = not fails and not gone, fails and not gone, fails and gone, mask == 1 << FILTERS.index(name)
    return int.from_bytes(fields.tobytes(), "little")


def failed(mask: int, name: str) -> bool:
    return bool(mask >> FILTERS.index(name) & 1)


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of `outcomes`, a row per step."""
    data = total.to_bytes(len(STEPS) * len(OUTCOMES) * FIELD, "little")
    return np.frombuffer(data, f"<i{FIELD}").reshape(len(STEPS), len(OUTCOMES))


def steps_of(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from how many documents (all, good, toxic) have each mask."""
    kinds = ("documents", "good", "toxic")
    every, good, toxic = (unpack(sum(int(n) * outcomes(int(m)) for m, n in zip(masks["mask"], masks[kind]))) for kind in kinds)
    removed = OUTCOMES.index("removed")
    letters = np.frombuffer(STEPS.encode(), np.uint8) - ord(FILTERS[0])
    total = np.zeros(len(FILTERS), np.int64)
    np.add.at(total, letters, every[:, removed])
    return pd.DataFrame(
        {
            "part": masks["part"].iloc[0],
            "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
            **{name: every[:, at] for at, name in enumerate(OUTCOMES)},
            "good_lost": good[:, removed],
            "toxic_lost": toxic[:, removed],
            "shapley": total[letters],
        }
    )


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per `part` and `mask`: how many `documents` have it, and how many of them are `good` and `toxic`.

    A text's first row, by id, passes E, and all other rows with that text fail it.
    Copies are alike in A to D, so only the first row of each text is looked for,
    and no group of copies comes together anywhere.
    """
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failures(text).alias("mask"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "mask", "good", "toxic")
    # Per text, one first row; the rest of each kind is what remains of the whole.
    firsts = rows.groupBy("digest").agg(F.min(row).alias("row")).select("row.*")
    copy = 1 << FILTERS.index("E")
    counted = rows.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", F.lit(1).alias("n")).unionAll(
        firsts.select("part", F.explode(F.array(F.struct("mask", F.lit(1).alias("n")), F.struct((F.col("mask") + copy).alias("mask"), F.lit(-1).alias("n")))).alias("m"), "good", "toxic")
        .select("part", "m.mask", "good", "toxic", "m.n")
    )
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per value of `part`, order of the filters and step: documents kept, removed, failing
    though removed before (`redundant`), failing nothing else (`unique_fails`), good and
    toxic ones removed, and what the filter removes summed over all orders (`shapley`).

    Null texts count as empty, null parts as ''. Of rows with the same text and id,
    one counts as first and the others as copies; null ids come last. Documents
    without labels are neither good nor toxic, and one labelled both ways counts as
    1. An empty table gives no rows. Other columns aren't read.
    """
    return mask_counts(docs, labels, part).groupBy("part").applyInPandas(steps_of, RESULT)
