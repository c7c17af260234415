import random
from collections import defaultdict

import pytest
from freqmoments.llm import packing


@pytest.mark.parametrize("seed", range(8))
def test_sequences_are_gapless_full_and_complete(spark, seed):
    pick, size = random.Random(seed), 64
    lengths = [pick.choice([1, 5, 13, 30, 33, 64, pick.randint(1, 64)]) for _ in range(pick.choice([0, 1, 40, 900]))]
    rows = [(i, 0, n, "kept") for i, n in enumerate(lengths)]
    rows += rows[:3]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, start long, length long, offset string"), size).collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted((r[0], r[2]) for r in rows)
    packs = defaultdict(list)
    for row in found:
        packs[row.sequence_id].append((row.offset, row.length))
    for pieces in packs.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    total = sum(r[2] for r in rows)
    assert sorted(packs) == list(range(len(packs)))
    assert len(packs) <= 1.35 * total / size + 1


def test_lengths_out_of_range():
    for length in (0, 65):
        with pytest.raises(ValueError):
            packing.pack_histogram({length: 1}, 64)
