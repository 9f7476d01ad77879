"""What the search for near-duplicates leaves in the folder that executors share."""

from __future__ import annotations

import random
from pathlib import Path

from orderlens.llm.order_minhash import near_duplicate_groups


def test_shingles_of_large_groups_do_not_stay_on_disk(spark, tmp_path):
    # Made-up texts: each replaces another stretch of the same text, so they share sketches but are no near-duplicates.
    draw = random.Random(7)
    base = [f"w{draw.randrange(10**6)}" for _ in range(2000)]
    texts = []
    for i in range(60):
        at = draw.randrange(1700)
        texts.append((i, " ".join([*base[:at], *(f"x{i}-{j}" for j in range(260)), *base[at + 260 :]])))
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored_bytes() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored_bytes()
    groups = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {g.doc_id for g in groups} == {g.group_id for g in groups} == set(range(60))
    assert stored_bytes() - before < sum(len(text) for _, text in texts)
