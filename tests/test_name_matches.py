"""Near matches of dealer names against a comparison of all pairs."""

import random
import unicodedata

from fleetreport.operators import name_matches
from fleetreport.sources.tables import tables_from_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_pairs_equal_a_comparison_of_all(spark):
    draw = random.Random(8)
    names = {"", "a", "ab", "Ünterlock", "unterlock", "Café  Lock", "cafe lock", "Straße"}
    while len(names) < 150:
        names.add("".join(draw.choice("aábc ") for _ in range(draw.randrange(9))))
    dealers = [(i, name, 1) for i, name in enumerate(sorted(names))] + [(900, "AB  ", 1), (901, None, 1)]
    t = tables_from_rows(spark, dealers=dealers)
    keys = {}
    for i, name, _ in dealers:
        if name is not None:
            keys.setdefault(name.rstrip(" ").lower(), []).append(i)
    plain = {key: "".join(c for c in unicodedata.normalize("NFD", key) if not unicodedata.combining(c)) for key in keys}
    for most in (0, 1, 2):
        expected = {(a, b, distance(plain[a], plain[b])) for a in keys for b in keys if a.encode() < b.encode()}
        expected = {pair for pair in expected if pair[2] <= most}
        rows = name_matches.dealer_name_near_matches(t, max_distance=most).collect()
        assert {tuple(row)[:3] for row in rows} == expected and len(rows) == len(expected)
        assert all(row["dealer_ids"] == sorted(keys[row["name_key"]]) for row in rows)
