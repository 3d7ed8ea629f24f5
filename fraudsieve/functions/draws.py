"""Deterministic random values derived from a row's key.

``rand()`` depends on how rows are partitioned and ordered, so it may change when a task is retried. A hash
of (seed, purpose, key) does not. Values generated with a different ``purpose`` are independent.
"""

from hashlib import blake2b

from fraudsieve.functions.values import double

# Limit the precision so that scaling a value to [low, high) never rounds up to high.
_UNIFORM_BITS = 48


def random_bits(key: str, seed: int, purpose: str) -> str:
    """Return a uniform 64-bit integer. The hash is one-to-one on bigint keys, so distinct keys never collide."""
    salt = int.from_bytes(
        blake2b(f"{seed}:{purpose}".encode(), digest_size=7).digest(), "big"
    )
    return f"xxhash64({salt}L, {key})"


def random_index(key: str, seed: int, purpose: str, size: int) -> str:
    """Return a uniform integer in [0, size)."""
    return f"pmod({random_bits(key, seed, purpose)}, {int(size)}L)"


def uniform(key: str, seed: int, purpose: str) -> str:
    """Return a uniform double in [0, 1)."""
    bits = (
        f"shiftrightunsigned({random_bits(key, seed, purpose)}, {64 - _UNIFORM_BITS})"
    )
    return f"({bits} * {double(2.0**-_UNIFORM_BITS)})"


def random_normals(key: str, seed: int, purpose: str, count: int) -> list[str]:
    """Return ``count`` independent standard normal doubles, two per Box-Muller transform."""
    samples = []
    for pair in range(0, count, 2):
        radius = f"sqrt(-2 * ln(1 - {uniform(key, seed, f'{purpose} radius {pair}')}))"
        angle = f"2 * pi() * {uniform(key, seed, f'{purpose} angle {pair}')}"
        samples += [f"({radius} * cos({angle}))", f"({radius} * sin({angle}))"]
    return samples[:count]
