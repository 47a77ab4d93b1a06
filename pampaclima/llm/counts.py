"""Random integer tables with fixed margins, and index permutations, as SQL.

``split_counts`` draws, exactly and without any row data, how many items of
each kind go to each of a bounded list of groups: the multivariate
hypergeometric law, which is the multinomial law once the totals are fixed.
``permuted`` maps an index in [0, n) to another one, one to one.  Both are
functions of a seed, so a rerun gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 24
# Once the list of groups is cut into this many pieces, they are halved in parallel.
SPREAD = 32


def permuted(index: str, n: str, *seed: str, back: bool = False) -> Column:
    """A keyed permutation of [0, n) applied to the SQL expression ``index``.

    Each round pairs x with (k - x) mod n and a hash bit of the pair decides
    whether the two swap, so every round is one to one for any n and undoes
    itself; the rounds in reverse lead ``back``.
    """
    keys = ", ".join(seed) or "0"
    mirror = f"pmod(pmod(xxhash64({keys}, r), {n}) + {n} - x, {n})"
    return F.expr(
        f"aggregate({f'sequence({ROUNDS}, 1, -1)' if back else f'sequence(1, {ROUNDS})'}, cast({index} as bigint), (x, r) -> "
        f"if(xxhash64({keys}, r, greatest(x, {mirror})) % 2 = 0, {mirror}, x))"
    )


def _ln_factorial(x: str) -> str:
    """ln(x!) to double precision: exact up to 20, Stirling's series above."""
    return (
        f"if({x} <= 20, ln(cast(factorial(cast(least({x}, 20) as int)) as double)), "
        f"({x} + 0.5D) * ln({x}) - {x} + 0.9189385332046727D + 1D / (12D * {x}) "
        f"- 1D / (360D * power({x}, 3)) + 1D / (1260D * power({x}, 5)))"
    )


def _hypergeometric(good: str, draws: str, pool: str, seed: str) -> str:
    """SQL for the number of ``good`` items among ``draws`` from ``pool``.

    Inverts the distribution function by walking up from ten standard
    deviations below the mean, so the work grows with the deviation only.
    """
    bad = "(v.pool - v.good)"
    log_p = " - ".join([
        " + ".join(_ln_factorial(x) for x in ("v.good", bad, "v.draws", "(v.pool - v.draws)")),
        _ln_factorial("w.lo"), _ln_factorial("(v.good - w.lo)"), _ln_factorial("(v.draws - w.lo)"),
        _ln_factorial(f"({bad} - v.draws + w.lo)"), _ln_factorial("v.pool"),
    ])
    mean = "(v.good / greatest(v.pool, 1D) * v.draws)"
    reach = f"(10D * sqrt({mean} * {bad} / greatest(v.pool, 1D)) + 10D)"
    step = f"(v.good - j + 1D) * (v.draws - j + 1D) / (j * ({bad} - v.draws + j))"
    walk = (
        "aggregate(if(w.hi > w.lo, sequence(cast(w.lo as bigint) + 1, cast(w.hi as bigint)), array()), "
        "named_struct('f', p, 'p', p, 'k', w.lo), "
        f"(a, j) -> if(a.f >= v.u, a, named_struct('f', a.f + a.p * {step}, 'p', a.p * {step}, 'k', cast(j as double))), "
        "a -> cast(a.k as bigint))"
    )
    bounds = (
        f"named_struct('lo', greatest(0D, v.draws - {bad}, floor({mean} - {reach})), "
        f"'hi', least(v.good, v.draws, ceil({mean} + {reach})))"
    )
    value = (
        f"named_struct('good', cast({good} as double), 'draws', cast({draws} as double), "
        f"'pool', cast({pool} as double), 'u', (shiftrightunsigned(xxhash64({seed}), 11) + 0.5D) / 9007199254740992D)"
    )
    # transform over one-element arrays names a value once instead of repeating it
    return f"transform(array({value}), v -> transform(array({bounds}), w -> transform(array(exp({log_p})), p -> {walk})[0])[0])[0]"


def split_counts(totals: DataFrame, groups: int, seed: int) -> DataFrame:
    """How many items of each kind each group receives.

    ``totals`` is one row with ``kinds`` (array of bigint: items of each kind)
    and ``sizes`` (array of bigint: places in each of ``groups`` groups, a
    power of two); both sums are equal.  Every way to deal the items out is
    equally likely.  Returns (group int, kinds array<bigint>), one row for
    each group.  The groups are halved again and again; each halving draws
    one count per kind, so no draw waits for another group's.
    """
    if groups < 1 or groups & (groups - 1):
        raise ValueError("the number of groups must be a power of two")
    level = totals.select(F.lit(0).alias("group"), "kinds", "sizes")
    width = groups
    while width > 1:
        half = width // 2
        if width == groups // SPREAD:
            level = level.repartition(SPREAD, "group")
        draw = _hypergeometric("g", "a.need", "a.pool", f"{seed}, {width}, `group`, size(a.taken)")
        level = level.selectExpr(
            "`group`", "kinds", "sizes",
            f"aggregate(kinds, named_struct('taken', cast(array() as array<bigint>), "
            f"'need', aggregate(slice(sizes, 1, {half}), 0L, (s, x) -> s + x), "
            f"'pool', aggregate(sizes, 0L, (s, x) -> s + x)), (a, g) -> "
            f"transform(array({draw}), k -> named_struct('taken', array_append(a.taken, k), "
            f"'need', a.need - k, 'pool', a.pool - g))[0], a -> a.taken) as first",
        ).selectExpr(
            f"inline(array(named_struct('group', `group`, 'kinds', first, 'sizes', slice(sizes, 1, {half})), "
            f"named_struct('group', `group` + {half}, 'kinds', zip_with(kinds, first, (x, y) -> x - y), "
            f"'sizes', slice(sizes, {half} + 1, {half}))))"
        )
        width = half
    return level.select("group", "kinds")
