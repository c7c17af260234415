"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand for
letters become one spelling. An Aho-Corasick automaton then finds all terms at
the start of words in one pass. Hits inside an exception phrase don't count, and
the summed weights are set against the length of the text.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.frames import labelled_sample, settled

#: Look-alikes and the letters they are read as. l, 1 and i become one letter.
LOOKALIKES = dict(zip("l1|034579@$аеорсухіѕјԁӏкмтвнαοειυνκτρ", "iiioeastgasaeopcyxisjdikmtbhaoeiuvktp", strict=True))
#: Profanity, personal insults and slurs that count even where no labels teach them.
#: Words that are harmless in another of the languages, as "retard" in French, are left to labels.
COMMON = (
    "fuck", "motherfuck", "shit ", "shithead", "shitty ", "bullshit", "asshole", "arsehole", "dumbass", "jackass", "bastard", "bitch",
    "cunt", "cocksuck", "dickhead", "douchebag", "twat ", "wanker", "whore", "scumbag", "idiot", "imbecil", "imbécil", "moron", "cretin",
    "stupid", "halfwit", "dimwit", "loser", "nigger", "nigga", "faggot", "kikes ", "spic ", "chink ", "gook ", "paki ", "wetback", "raghead",
    "towelhead", "tranny", "arschloch", "wichser", "hurensohn", "fotze", "schlampe", "missgeburt", "drecksau", "vollidiot", "kanake",
    "connard", "connasse", "salope", "encul", "pétasse", "fils de pute", "bougnoul", "youpin", "gilipollas", "pendejo", "cabrón", "maricón",
    "hijo de puta", "hija de puta", "malparido", "sudaca",
)
COMMON_WEIGHT = 3.0
#: Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "stupid question", "idiot proof", "sore loser", "chink in the")

#: Labelled documents that a lexicon is learned from, at most.
SAMPLE = 12_000
#: Lengths of word beginnings that may become terms. Whole words may have any length.
LENGTHS = range(3, 11)
#: Places of a term in one text that count, at most: one text can't make a term.
REPEATS = 3
#: What is counted of a term: its places in clean and in toxic texts, and the toxic texts that hold it.
COUNTS = ("clean", "toxic", "toxic_texts")
#: How surprising a term's share of places in toxic texts must be, in nats.
SURPRISE = 20.0
#: Least weight of a term: the logarithm of how much more toxic texts use it.
LEAST_WEIGHT = 2.0
#: Weight that makes a short text score 1 - 1/e, and how much more each word of it asks for.
BASE, PER_WORD = 4.5, 0.01

#: Odd factors that each put hashes in another order: 8 groups of 4.
MIXES = np.random.default_rng(0).integers(2**63, size=(8, 4), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

FOLD = {ord(a): b for a, b in LOOKALIKES.items()}
FOLD |= {0xFEE0 + c: FOLD.get(c, chr(c)) for c in range(0x21, 0x7F)}  # full-width forms


def fold(text: str) -> str:
    """`text` in lower case with look-alikes folded; lengths may differ."""
    return text.lower().translate(FOLD)


class Lexicon(NamedTuple):
    """Folded terms with weights, and folded exception phrases. A term matches the
    beginning of a word, or the whole word if it ends in a space."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = tuple(map(fold, EXCEPTIONS))


@functools.lru_cache(maxsize=4)
def automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms:
        found.add_word(term.rstrip(" "), (len(term.rstrip(" ")), weight, term[-1] == " "))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), 0.0, False))
    if not len(found):
        return None
    found.make_automaton()
    return found


def score_text(text: str, lexicon: Lexicon) -> float:
    """From 0 (no term) towards 1, by the weight of the terms found for the length."""
    matcher = automaton(lexicon)
    if not text or matcher is None:
        return 0.0
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight, whole) in matcher.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum() or whole and folded[end + 1 : end + 2].isalnum():
            continue
        (hits if weight else excused).append((start, end, weight))
    # How far the exceptions reach that start no later than each of them.
    excused.sort()
    starts, reach = [x for x, _, _ in excused], [-1, *accumulate((y for _, y, _ in excused), max)]
    total = sum(w for a, b, w in hits if reach[bisect_right(starts, a)] < b)
    return float(1 - np.exp(-total / (BASE + PER_WORD * len(folded.split()))))


def score(text: Column, lexicon: Lexicon) -> Column:
    """Double column from 0 to 1; null and empty texts get 0."""

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, lexicon) for t in texts], dtype=float)

    return apply(text)


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Lexicon:
    """A lexicon from `labels.toxic` on up to `rows` labelled documents.

    Terms are beginnings of words that toxic texts hold far more often than
    others. Near copies among the examples count once, as their shared wording
    would look telling. Without enough labels the common insults remain.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            clean, toxic, texts = Counter(), Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                places = candidates(text)
                (toxic if label else clean).update(places)
                texts.update(places.keys() if label else ())
            terms = list(clean.keys() | toxic.keys())
            yield pd.DataFrame({"term": terms} | {name: [c[t] for t in terms] for name, c in zip(COUNTS, (clean, toxic, texts))})

    sample = without_copies(labelled_sample(docs, labels, "toxic", rows))
    counted = sample.mapInPandas(count, ", ".join(["term string", *(f"{name} long" for name in COUNTS)]))
    found = counted.groupBy("term").agg(*(F.sum(name).alias(name) for name in COUNTS))
    return choose([tuple(r) for r in telling(settled(found)).collect()])


def telling(counts: DataFrame) -> DataFrame:
    """`term`, `surprise` and `weight` of the terms in `counts` that toxic texts hold
    far more often than others, however few of the texts are toxic. A term of one
    toxic text alone could be its subject, so it takes two.

    `counts` has the columns `COUNTS` and is read twice: pass a stored table.
    """
    texts = counts.where("term = ''").first()  # the empty term stands for all texts
    clean, toxic = (texts["clean"], texts["toxic"]) if texts else (0, 0)
    if not clean or not toxic:
        return counts.select("term", F.lit(0.0).alias("surprise"), F.lit(0.0).alias("weight")).limit(0)
    base, share = toxic / (clean + toxic), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    in_clean = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = F.col("toxic") * F.log(share / base) + in_clean
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    scored = counts.where("term != '' and toxic_texts > 1").select("term", surprise.alias("surprise"), weight.alias("weight"))
    return scored.where((F.col("surprise") >= SURPRISE) & (F.col("weight") >= LEAST_WEIGHT))


def candidates(text: str) -> dict[str, int]:
    """Places, up to `REPEATS`, of a text's folded words (with a space), their
    beginnings, and once the empty term."""
    places = Counter({"": 1})
    for word, count in Counter(re.findall(r"[^\W_]+", fold(text))).items():
        places[word + " "] += count
        for length in LENGTHS:
            if length <= len(word):
                places[word[:length]] += count
    return {term: min(count, REPEATS) for term, count in places.items()}


def without_copies(examples: DataFrame) -> DataFrame:
    """`examples` with one row of those that have the same `label` and nearly the same `text`."""

    @F.pandas_udf("array<long>")
    def wording(texts: pd.Series) -> pd.Series:
        return texts.map(wordings)

    rows = settled(examples.select("*", F.monotonically_increasing_id().alias("row"), wording("text").alias("wordings")))
    first = rows.select("row", "label", F.explode("wordings").alias("wording")).groupBy("label", "wording").agg(F.min("row").alias("row"))
    return rows.join(first.groupBy("row").count().where(F.col("count") == len(MIXES)), "row", "left_semi")


def wordings(text: str) -> list[int]:
    """For each row of `MIXES`, a hash of the word pairs that come first in its orders.

    Two texts that share most pairs nearly always have one hash in common; a few
    shared pairs, however frequent, don't suffice.
    """
    words = text.lower().split() + [""]
    pairs = np.array([xxhash.xxh64_intdigest(f"{a} {b}") for a, b in zip(["", *words], words)], np.uint64)
    least = np.array([[(pairs * mix).min() for mix in mixes] for mixes in MIXES])
    return [xxhash.xxh64_intdigest(some.tobytes(), seed) >> 1 for seed, some in enumerate(least)]


def choose(found: list[tuple[str, float, float]]) -> Lexicon:
    """The most surprising of the terms, surprises and weights in `found`, none of which
    begins another, and common insults."""
    ranked = sorted(found, key=lambda f: (f[1], f[0][-1] != " ", len(f[0]), f[0]), reverse=True)
    chosen: dict[str, float] = {}
    for term, weight in [(term, weight) for term, _, weight in ranked] + [(fold(t), COMMON_WEIGHT) for t in COMMON]:
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen[term] = weight
    return Lexicon(tuple(chosen.items()))
