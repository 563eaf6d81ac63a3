"""Comparison of results whose rows have no order."""


def same(got, expected):
    """Equal as bags of rows."""
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, expected)))
