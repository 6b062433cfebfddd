"""Memory and order of the steps under the searches for repeats."""

import tracemalloc

import numpy as np

from cadastra.llm import passage_dedup, repeats


def test_places_are_told_apart_in_little_memory():
    held = [np.random.default_rng(i).integers(0, 1 << 20, 1 << 18, np.uint32) for i in range(8)]
    places, times = np.unique(np.concatenate(held), return_counts=True)
    size = sum(h.nbytes for h in held)
    tracemalloc.start()
    got, again = repeats._distinct(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got == places).all() and (again == (times > 1)).all()
    assert peak < 3 * size


def test_ranks_keep_the_order_of_equal_values():
    for top in (9, 1 << 62):  # small values are sorted together with their places, large ones on their own
        values = np.random.default_rng(3).integers(0, 9, 5000) * (top // 9)
        order, rank = passage_dedup._ranked(values)
        assert (order == np.argsort(values, kind="stable")).all()
        assert (rank == np.unique(values, return_inverse=True)[1]).all()
