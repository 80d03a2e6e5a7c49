"""Array steps behind the search for repeated passages, against plain loops."""

import numpy as np
import pyarrow as pa

from reviewlens.llm import bytetext


def test_names_of_runs_agree_wherever_they_are_computed():
    names = np.random.default_rng(1).integers(0, 2**64, 40, dtype=np.uint64)
    for length in range(1, 16):
        value = [sum(int(n) * 0xD1342543DE82EF95 ** (length - 1 - k) for k, n in enumerate(names[i : i + length])) % 2**64 for i in range(41 - length)]
        want = bytetext.mix(np.array(value, np.uint64))
        assert (bytetext.window_names(names, length) == want).all()
        places = np.array([0, 3, 40 - length])
        assert (bytetext.run_names(names, places, length) == want[places]).all()
    assert len(bytetext.window_names(names, 41)) == 0
