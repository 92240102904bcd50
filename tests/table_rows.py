"""Rows of a DataFrame in an order that tests can compare."""


def rows(df, order=None):
    """Rows of ``df`` as sorted tuples, NULL-safe."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
