from hypothesis import given, settings
from hypothesis import strategies as st

from botwatch.functions.murmur import bloom_positions_local, murmur3_32
from botwatch.operators.bloom import bloom_shape
from tests.scalar_hash import murmur3_x86_32, positions


def test_published_values():
    assert murmur3_32([b"foo"], [0])[0][0] == -156908512
    assert murmur3_32([b""], [0])[0][0] == 0
    assert murmur3_32([b"a"], [0])[0][0] == 1009084850
    assert list(bloom_positions_local(["foo"], 480, 4).ravel()) == [128, 466, 322, 362]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.integers(1, 9), st.integers(1, 5000))
def test_vectorized_equals_scalar(keys, k, m):
    got = bloom_positions_local(keys, m, k)
    for i, key in enumerate(keys):
        assert list(got[:, i]) == positions(key, m, k)
        assert murmur3_32([key.encode()], [3])[0][0] == murmur3_x86_32(key.encode(), 3)


def test_sizing_examples():
    assert (bloom_shape(60, 0.1).m, bloom_shape(60, 0.1).k) == (288, 4)
    assert (bloom_shape(100, 0.1).m, bloom_shape(100, 0.1).k) == (480, 4)
    assert (bloom_shape(1000, 0.01).m, bloom_shape(1000, 0.01).k) == (9586, 7)
    assert (bloom_shape(0, 0.1).m, bloom_shape(0, 0.1).k) == (5, 4)


def test_null_reads_as_empty():
    assert list(bloom_positions_local([None], 97, 3).ravel()) == positions("", 97, 3)
