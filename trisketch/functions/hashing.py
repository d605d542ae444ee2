"""Seeded hash families as native column expressions.

Every hash here is plain long arithmetic inside the JVM, so it stays in
whole-stage code generation and gives the same answer on every executor and
on every retry of a task.  Coefficients come from a parameter table (one row
per colouring run or sketch row) or from the caller; nothing is drawn with
``rand()`` inside a plan.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime of the affine hash family ((a*x + b) mod p) mod m.
PRIME = 8191
# Mersenne prime 2^31 - 1 that bounds the sign polynomial.
SIGN_MODULUS = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(int(v)).cast("long")


def affine_hash(x: Column | str, a: Column | int, b: Column | int,
                m: Column | int, p: int = PRIME) -> Column:
    """``((a * (x mod p) + b) mod p) mod m`` with non-negative mods.

    ``x`` is reduced modulo ``p`` first, so negative ids and ids near the
    64-bit limits never overflow.  The result is an int in ``[0, m)``.
    Ids equal modulo ``p`` always collide: the family is only pairwise
    independent, which biases node-colour estimates on regularly spaced ids.
    """
    pl = F.lit(p).cast("long")
    xr = F.pmod(_col(x).cast("long"), pl)
    h = F.pmod(_lit(a) * xr + _lit(b), pl)
    return F.pmod(h, _lit(m)).cast("int")


def sign_hash(x: Column | str, c3: Column | int, c2: Column | int,
              c1: Column | int, c0: Column | int) -> Column:
    """Item sign in {-1, +1} from a cubic polynomial over ``GF(2^31 - 1)``.

    With ``y = x mod M`` the polynomial ``c3*y^3 + c2*y^2 + c1*y + c0`` is
    evaluated by Horner's rule, reducing modulo ``M`` after each step, so no
    intermediate value reaches 2^63.  The sign is ``1 - 2 * (t mod 2)``.
    """
    m = F.lit(SIGN_MODULUS).cast("long")
    y = F.pmod(_col(x).cast("long"), m)
    t = F.pmod(_lit(c3) * y + _lit(c2), m)
    t = F.pmod(t * y + _lit(c1), m)
    t = F.pmod(t * y + _lit(c0), m)
    return (F.lit(1) - F.lit(2) * F.pmod(t, F.lit(2).cast("long"))).cast("int")


def color_key(x: Column, y: Column, z: Column) -> tuple[Column, Column, Column]:
    """Sorted colour triple ``(c1 <= c2 <= c3)`` of three int columns."""
    lo = F.least(x, y, z)
    hi = F.greatest(x, y, z)
    mid = x + y + z - lo - hi
    return lo, mid, hi


def edge_part(u: Column | str, v: Column | str, parts: Column | int,
              salt: Column | int) -> Column:
    """Reproducible part in ``[0, parts)`` for the edge ``u < v``.

    The first eight hexadecimal digits of the MD5 digest of ``"salt:u:v"``
    (ids in decimal with their sign) read as an unsigned integer, mod
    ``parts``.  Copies of one canonical edge always land in the same part.
    """
    text = F.concat_ws(":", _lit(salt).cast("string"), _col(u).cast("string"),
                       _col(v).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(head, _lit(parts)).cast("int")


def draw_affine_coefficients(n: int, seed: int | None = None,
                             p: int = PRIME) -> list[tuple[int, int]]:
    """Draw ``n`` pairs ``(a, b)`` with ``1 <= a < p`` and ``0 <= b < p``.

    Drawn once on the driver; pass ``seed=None`` for fresh coefficients on
    every call.  The values then enter plans as literals or a small table.
    """
    rng = random.Random(seed) if seed is not None else random.SystemRandom()
    return [(rng.randint(1, p - 1), rng.randint(0, p - 1)) for _ in range(n)]
