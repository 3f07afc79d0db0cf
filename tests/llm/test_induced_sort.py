"""Suffix order and shared prefixes against plain sorting, with queues that spill."""

from hypothesis import given, settings
from hypothesis import strategies as st

from inkline.llm.induced_sort import SpillQueue, sorted_suffixes


def shared(a, b, most):
    n = 0
    while n < min(len(a), len(b), most) and a[n] == b[n]:
        n += 1
    return n


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60), st.sampled_from([3, 10, 100]), st.sampled_from([4, 1000]))
def test_order_and_shared_lengths(values, most, in_memory):
    text = bytes([*values, 0])
    got = list(sorted_suffixes(text, most, in_memory))
    order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    assert [i for i, _ in got] == order
    assert [n for _, n in got[1:]] == [shared(text[a:], text[b:], most) for a, b in zip(order, order[1:])]


def test_queue_keeps_order_beyond_memory():
    queue, values = SpillQueue(10), [(i * 7919 % 1000, i) for i in range(1000)]
    for v in values:
        queue.push(v)
    assert [queue.pop() for _ in values] == sorted(values) and queue.head() is None
