"""Conversations brought into the order that training expects, by the cheapest edits.

A repaired conversation may begin with a system row; then user and assistant take
turns, and the assistant speaks last. The edits are found as a shortest path whose
lengths are single integers: the cost in the high digits and the letters of the
edits below, so that the least integer is also the first of equally cheap edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits by their letters: delete, insert, keep, give another role; their digits follow the alphabet.
DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a row costs besides if it stays though its end is missing.
TRUNCATED = 5
#: Bits of a digit. 0 means that the edits have ended.
DIGIT = 3
#: Rows after which the edits that all paths share are set down, so that integers stay short.
STRETCH = 64

#: What has been said so far: nothing, the system's row, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that user and assistant rows take from there.
SPEAKS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
IN_ORDER = {"su", "ua", "au"}

SPACE = " \t\n\v\f\r"
#: Faults in a row, of which the first counts.
FINE, BLANK, DUPLICATE, CUT = range(4)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
FOUND = ", ".join(f"{name} long" for name in COUNTS) + ", audit string"


def may_keep(state: int, initial: str) -> int | None:
    """What has been said after a row that keeps its role, or None if it can't stand there."""
    after = INITIALS.get(initial)
    return after if after == SPEAKS[state] or after == SYSTEM and state == NOTHING else None


def cheapest(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for rows given by role initial and fault."""
    cost, settled = 0, ""
    # By what has been said: the path's length as one integer, and how many letters it has.
    paths = {NOTHING: (0, 0)}
    for low in range(0, max(len(rows), 1), STRETCH):
        some = rows[low : low + STRETCH]
        # Undecided letters, and an insertion and an edit per row, and insertions at the end.
        most = max(n for _, n in paths.values())
        width = most + 2 * len(some) + 4
        paths = {state: (value << DIGIT * (width - most), n) for state, (value, n) in paths.items()}

        def longer(path: tuple[int, int], letter: str, more: int = 0) -> tuple[int, int]:
            value, n = path
            digit = LETTERS.index(letter) + 1
            return value + ((COST[letter] + more) << DIGIT * width) + (digit << DIGIT * (width - 1 - n)), n + 1

        for initial, fault in some:
            after: dict[int, tuple[int, int]] = {}
            for state, path in inserted(paths, longer).items():
                steps = [(state, longer(path, DELETE))]
                if fault in (FINE, CUT):
                    more = TRUNCATED if fault == CUT else 0
                    steps.append((SPEAKS[state], longer(path, REROLE, more)))
                    if (kept := may_keep(state, initial)) is not None:
                        steps.append((kept, longer(path, KEEP, more)))
                for to, found in steps:
                    after[to] = min(after.get(to, found), found)
            paths = after
        if low + STRETCH >= len(rows):
            ends = inserted(inserted(paths, longer), longer)
            paths = {NOTHING: min(ends[state] for state in (NOTHING, ASSISTANT) if state in ends)}
        letters = {state: spelled(value, width)[:n] for state, (value, n) in paths.items()}
        first, last = min(letters.values()), max(letters.values())
        common = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(map(len, letters.values())))
        least = min(value >> DIGIT * width for value, _ in paths.values())
        cost, settled = cost + least, settled + first[:common]
        most = max(n for _, n in paths.values()) - common
        mask = (1 << DIGIT * (width - common)) - 1
        paths = {
            state: ((((value >> DIGIT * width) - least) << DIGIT * most) + ((value & mask) >> DIGIT * (width - common - most)), n - common)
            for state, (value, n) in paths.items()
        }
    return cost, settled


def inserted(paths: dict, longer) -> dict:
    """`paths`, and those that an inserted row makes of them where that is shorter."""
    out = dict(paths)
    for state, path in paths.items():
        found, to = longer(path, INSERT), SPEAKS[state]
        out[to] = min(out.get(to, found), found)
    return out


def spelled(value: int, width: int) -> str:
    """The letters in the low digits of a path's length."""
    digits = (value >> DIGIT * at & (1 << DIGIT) - 1 for at in reversed(range(width)))
    return "".join(LETTERS[d - 1] if d else " " for d in digits)


def edited(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each row that stays or is new when `audit` is applied to `rows`."""
    state = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter != DELETE:
            state = may_keep(state, role[:1]) if letter == KEEP else SPEAKS[state]
            yield (role if letter == KEEP else NAMES[state]), text


def fault_of(role: str, text: str, seen: set[int]) -> int:
    """The first fault of a row. `seen` holds hashes of the conversation's earlier rows and gets this one's."""
    own = xxhash.xxh3_128_intdigest(f"{len(role)}:{role}{text}".encode("utf-8", "replace"))
    again, end = own in seen, text.rstrip(SPACE)
    seen.add(own)
    return BLANK if not end else DUPLICATE if again else FINE if end[-1] in ".!?" else CUT


def check(rows: Iterator[tuple]) -> dict:
    """`FOUND` for one conversation's rows (turn, whether it is known, role, text) in order."""
    turns, least, most, last = 0, None, None, None
    facts, seen, illegal = [], set(), 0
    for turn, known, role, text in rows:
        if known:
            turns += turn != most
            least, most = turn if least is None else least, turn
        illegal += last is not None and last + role[:1] not in IN_ORDER
        last = role[:1]
        facts.append((last, fault_of(role, text, seen)))
    cost, audit = cheapest(facts)
    faults = [fault for _, fault in facts]
    gaps = min(most - least + 1 - turns, 2**63 - 1) if turns else 0
    return dict(zip(COUNTS, (gaps, *map(faults.count, (BLANK, DUPLICATE, CUT)), illegal, cost))) | {"audit": audit}


def framed(records: Iterator[dict], size: int = 1000) -> Iterator[pd.DataFrame]:
    """The records as tables of up to `size` rows."""
    while some := list(islice(records, size)):
        yield pd.DataFrame(some)


def in_order(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of all batches, one after another."""
    for batch in batches:
        yield from zip(*(batch[name].tolist() for name in batch.columns))


def repair(rows: DataFrame) -> DataFrame:
    """Per `conv_id` of `rows` (`turn`, `role`, `text`): what is wrong and how it is mended.

    Rows are taken by turn, null turns first, and rows of one turn by role and text.
    `gaps` counts turns missing between the first and the last; `blank`,
    `duplicate` and `truncated` count rows by their first fault; `illegal` counts
    neighbours whose roles don't follow each other. `audit` has a letter per edit
    and `cost` their sum; `repaired_sha256` is the digest of the repaired rows as
    `role:text`, joined by line breaks. Null roles and texts count as one space.
    Repeated rows are duplicates. Null ids are one conversation. Other columns
    aren't read; an empty table gives no rows.

    A conversation is read as a stream, twice: all edits are known only at its end.
    Of a long one, a task holds a hash and a fault per row, never the texts.
    """
    turn = F.col("turn").cast("long")
    turn, kind = F.col("turn").cast("long"), rows.schema["conv_id"].dataType
    rows = rows.select(
        F.col("conv_id").cast("string").alias("key"), F.coalesce(turn, F.lit(0)).alias("turn"), turn.isNotNull().alias("known"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from framed({"key": key} | check(r[1:] for r in some) for key, some in groupby(in_order(batches), key=itemgetter(0)))

    def finish(some: Iterator[tuple]) -> dict:
        head, whole, joint = next(some), hashlib.sha256(), b""
        found = {"key": head[0]} | head[-1]
        for role, text in edited(found["audit"], (r[3:5] for r in some)):
            whole.update(joint + f"{role}:{text}".encode("utf-8", "replace"))
            joint = b"\n"
        return found | {"repaired_sha256": whole.hexdigest()}

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from framed(finish(some) for _, some in groupby(in_order(batches), key=itemgetter(0)))

    by_turn = rows.repartition("key").sortWithinPartitions("key", "known", "turn", "role", "text")
    heads = by_turn.mapInPandas(find, "key string, " + FOUND).select("key", F.struct(*COUNTS, "audit").alias("found"))
    # What was found comes before the conversation's rows.
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("key")
    both = both.sortWithinPartitions("key", F.col("found").isNull(), "known", "turn", "role", "text")
    done = both.mapInPandas(digest, f"key string, {FOUND}, repaired_sha256 string")
    return done.select(F.col("key").cast(kind).alias("conv_id"), *COUNTS, "audit", "repaired_sha256")
