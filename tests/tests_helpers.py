"""Small helpers shared by the tests."""


def python_title(s: str) -> str:
    """Upper-case a letter after a non-letter, lower-case other letters."""
    out, prev = [], False
    for ch in s:
        out.append(ch.lower() if prev else ch.upper())
        prev = ch.isalpha()
    return "".join(out)


def approx_equal(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b
