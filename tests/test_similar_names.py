"""Similar names against comparing all pairs."""

import random

from npaflow.operators import similar_bank_names
from npaflow.schema import PANEL_SCHEMA


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    letters = "abÄß 𝄞.B"

    def edited(name):
        for _ in range(rng.randint(0, 3)):
            k = rng.randint(0, len(name))
            name = name[:k] + rng.choice(["", rng.choice(letters)]) + name[k + rng.randint(0, 1) :]
        return name

    names = ["", "a", "ab", "abc", None]
    # Lengths around the point from which names are matched by their thirds.
    for length in (3, 12, 62, 63, 64, 65, 66, 67, 300):
        name = "".join(rng.choice(letters) for _ in range(length))
        names += [name, *(edited(name) for _ in range(12))]
    rows = [(rng.choice([None, 2019, 2020, 2021]), "A", name, None, None, None) for name in names * 2]
    years = {}
    for year, _, name, *_ in rows:
        years.setdefault(name, set()).add(year)
    every = sorted(n for n in years if n is not None)
    want = {
        (a, b, d, len((years[a] & years[b]) - {None}))
        for k, a in enumerate(every)
        for b in every[k + 1 :]
        if (d := distance(a.lower(), b.lower())) <= 2
    }
    found = similar_bank_names(spark.createDataFrame(rows, PANEL_SCHEMA))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
