"""Row hashes and seeded pseudo-random numbers.

Both depend only on the row's own values, so results are deterministic across task retries, row orders and
cluster sizes.
"""

from collections.abc import Iterable

from holdfast.functions.sql import literal, quote_identifier


def digest(columns: Iterable[str], salt: int = 0) -> str:
    """Return a 64-bit hash of the given columns. Different salts give independent hashes.

    Spark's hash skips nulls, so (null, 1) would collide with (1, null). A null flag per column prevents this.
    """
    hash_inputs = ", ".join(
        f"isnull({quote_identifier(name)}), {quote_identifier(name)}"
        for name in columns
    )
    return f"xxhash64({salt}, {hash_inputs})"


def draw(seed: int, namespace: str, *key_exprs: str) -> str:
    """Return a uniform pseudo-random 64-bit number for a row's key. Different namespaces give independent numbers."""
    return f"xxhash64({literal(namespace)}, {seed}L, {', '.join(key_exprs)})"
