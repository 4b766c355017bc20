"""Stack kernels against direct formulas."""

import math
import tracemalloc

import numpy as np
import pytest

from sightline.operators import kernels as K


def test_binary_patterns_of_a_small_batch_stay_small():
    stack = np.random.default_rng(3).integers(0, 256, (512, 32, 32)).astype(float)
    tracemalloc.start()
    codes = K.lbp(stack, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * stack.nbytes
    assert (codes[:3] == K.lbp(stack[:3], 1)).all()


@pytest.mark.parametrize("border", ["zero", "nearest", "mirror"])
def test_gabor_bank_equals_direct_convolution(border):
    stack = np.random.default_rng(4).random((3, 20, 24))
    found = K.gabor_bank(stack, border=border).reshape(3, 2, 4, 20, 24)
    for f, frequency in enumerate((0.1, 0.4)):
        sigma = 0.56 / frequency
        r = math.ceil(3 * sigma)
        y, x = np.mgrid[-r:r + 1, -r:r + 1]
        padded = np.pad(stack, ((0, 0), (r, r), (r, r)), mode=K.PAD_MODES[border])
        windows = np.lib.stride_tricks.sliding_window_view(padded, (2 * r + 1, 2 * r + 1), axis=(1, 2))
        for a, angle in enumerate(K.GABOR_ANGLES):
            wave = np.cos(2 * math.pi * frequency * (x * math.cos(angle) + y * math.sin(angle)))
            taps = np.exp(-(x ** 2 + y ** 2) / (2 * sigma ** 2)) / (2 * math.pi * sigma ** 2) * wave
            assert np.allclose(found[:, f, a], np.einsum("nyxij,ij->nyx", windows, taps), atol=1e-12)


def test_each_morphology_operation_runs_alone():
    stack = np.random.default_rng(5).random((4, 9, 11))
    together = K.morphology(stack, 2)
    assert list(K.MORPHOLOGY) == ["erode", "dilate", "open", "close", "outer", "inner"]
    assert all((run(stack, 2) == together[op]).all() for op, run in K.MORPHOLOGY.items())
    assert (together["open"] <= stack).all() and (together["close"] >= stack).all()
