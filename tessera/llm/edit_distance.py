"""Myers' bit-parallel edit distance: one column of the distance table is held
in the bits of two integers, so a step costs a few integer operations whatever
the pattern's length up to a machine word, and grows slowly beyond."""

from __future__ import annotations

from os.path import commonprefix


def _columns(pattern: str, text: str, anywhere: bool):
    """The distance of the whole pattern to the text that ends at each place:
    from its start, or from ``anywhere`` in it."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    carry = 0 if anywhere else 1
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal
        vertical = equal | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 | carry, minus << 1
        up, down = full & (minus | ~(vertical | plus)), full & plus & vertical
        yield score


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``."""
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    score = 0
    for score in _columns(a, b, anywhere=False):
        pass
    return score


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` nearest to ``pattern``; the
    first end when several are equally near."""
    best = (len(pattern), 0)
    for end, score in enumerate(_columns(pattern, text, anywhere=True), 1):
        if score < best[0]:
            best = (score, end)
    return best
