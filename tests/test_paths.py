"""Frequent paths against counting every stretch of every history, on small histories made up here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators.paths import frequent_paths


def test_paths_equal_counting_every_stretch(spark):
    draw = random.Random(5)
    rows = [(u, draw.randint(0, 300), i, draw.choice("aabc")) for u in range(20) for i in range(draw.choice([1, 5, 40]))]
    rows += [(99, t, t, "abcd"[t % 4]) for t in range(25)] + [(98, t, t, "abcd"[t % 4]) for t in range(12)] + [(97, t, t, "abcd"[t % 4]) for t in range(9)]
    odd = [(None, 1, 1, "a"), (1, 2, 2, None), rows[0], rows[0]]
    histories = defaultdict(set)
    for user, *at in rows:
        histories[user].add(tuple(at))
    users: Counter = Counter()
    for steps in histories.values():
        types = [s for *_, s in sorted(steps)]
        users.update({tuple(types[a:b]) for a in range(len(types)) for b in range(a + 2, len(types) + 1)})
    expected = {path: n for path, n in users.items() if n >= 0.1 * len(histories)}
    events = spark.createDataFrame(rows + odd, "who int, t int, id int, what string").repartition(3)
    found = frequent_paths(events, "who", ["t", "id"], "what", F.floor(F.col("t") / 10), 0.1).collect()
    assert len(found) == len(expected) and {tuple(r.path): r.users for r in found} == expected
    assert max(map(len, expected)) == 9
    assert frequent_paths(events.limit(0), "who", ["t", "id"], "what", F.col("t"), 0.1).collect() == []
