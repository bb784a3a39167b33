import numpy as np

from changelens.llm.jaccard import distinct, parity


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(7)
    for size in (1, 5, 100, 5000):
        grams = distinct(rng.integers(0, 2**64, size, dtype=np.uint64))
        for changed in (0, 1, size // 10, size):
            other = distinct(np.concatenate([grams[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)]))
            bits = sum(int(x).bit_count() for x in (parity(grams) ^ parity(other)).view(np.uint64))
            assert bits <= len(np.setxor1d(grams, other))
            assert changed or bits == 0
