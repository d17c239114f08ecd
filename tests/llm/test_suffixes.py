from __future__ import annotations

import numpy as np

from lotlens.llm.suffixes import search, suffix_array


def test_order_groups_and_search():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 400):
        for depth in (1, 3, 8):
            symbols = np.append(rng.integers(1, 4, n), np.zeros(depth, np.int64))
            order, group = suffix_array(symbols, depth)
            heads = [tuple(symbols[i : i + depth]) for i in range(len(symbols))]
            assert sorted(order) == list(range(len(symbols)))
            ordered = [heads[i] for i in order]
            assert ordered == sorted(heads)
            full = range(len(symbols) - depth + 1)
            assert all((group[i] == group[j]) <= (heads[i] == heads[j]) for i in full for j in full[:60])
            inside = order[order < n]
            queries = rng.integers(0, 4, (20, depth))
            low, high = search(symbols, inside, queries)
            for q, a, b in zip(queries, low, high):
                assert sorted(inside[a:b]) == [i for i in range(n) if heads[i] == tuple(q)]
