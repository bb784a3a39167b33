"""Reading a database table over several connections."""

import re

from changelens.sources.sinks import key_ranges


def test_ranges_hold_every_key_once():
    for first, last, parts in ((1, 100, 8), (-5, 5, 3), (7, 7, 16), (1, 17, 16), (0, 10**12, 4)):
        ranges = [tuple(map(int, re.fullmatch(r"id BETWEEN (-?\d+) AND (-?\d+)", r).groups())) for r in key_ranges("id", first, last, parts)]
        assert len(ranges) <= parts and ranges[0][0] == first and ranges[-1][1] == last
        assert all(low <= high for low, high in ranges) and all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
