"""Keyed pseudo-random draws.

``rand(seed)`` depends on how rows fall into partitions, so a recomputed
task (after a lost executor) or a different partition count would change the
result. Here every draw is a hash of (seed, stream name, row key): the same
row always gets the same value, whatever the partitioning, and each column or
copy uses its own stream name so draws are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def uniform(seed: int, stream: str, *key: Column | str) -> Column:
    """U(0, 1), open at both ends, from 53 bits of xxhash64(seed, stream, key...)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols)
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + 0.5) / _TWO53


def uniform_between(lo: float, hi: float, seed: int, stream: str, *key: Column | str) -> Column:
    return F.lit(float(lo)) + (hi - lo) * uniform(seed, stream, *key)


def normal(mean: float, sd: float, seed: int, stream: str, *key: Column | str) -> Column:
    """N(mean, sd) by Box-Muller from two keyed uniforms."""
    u1 = uniform(seed, stream + "#1", *key)
    u2 = uniform(seed, stream + "#2", *key)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(float(mean)) + float(sd) * z


def integer_between(lo: int, hi: int, seed: int, stream: str, *key: Column | str) -> Column:
    """Uniform integer in [lo, hi], both inclusive."""
    u = uniform(seed, stream, *key)
    return (F.lit(int(lo)) + F.floor(u * (hi - lo + 1))).cast("int")


def weighted_choice(probs: list[float], seed: int, stream: str, *key: Column | str) -> Column:
    """Index 0..len(probs)-1 drawn with the given probabilities, one draw per row."""
    u = uniform(seed, stream, *key)
    out = None
    acc = 0.0
    for i, p in enumerate(probs[:-1]):
        acc += p
        out = F.when(u < acc, i) if out is None else out.when(u < acc, i)
    last = len(probs) - 1
    return (out.otherwise(last) if out is not None else F.lit(last)).cast("int")
