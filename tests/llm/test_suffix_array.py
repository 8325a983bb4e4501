import random

from crease.llm.suffix_array import suffix_array


def test_orders_all_suffixes():
    rng = random.Random(8)
    texts = [b"", b"a", b"aaaa", b"banana", b"mississippi", b"abababab", b"ba" * 9 + b"b"]
    texts += [bytes(rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))) for _ in range(2000)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
