"""Order-dependent per-stroke scans: exponential smoothing and thinning.

Each output value depends on the previous *output* (smoothing rounds at every
step, thinning compares with the last *kept* point), so neither ``lag`` nor a
window frame can express them.  They run over the packed point array of each
stroke, without an extra shuffle, and in one of two ways with equal results:
:func:`thin_with_arrow` steps all strokes of an Arrow batch together in numpy,
and an ``aggregate`` fold runs in the JVM without a Python worker.  Both work on
exact integers in units of 10^-4 (the decimal(8,4) grid) with explicit
half-away-from-zero rounding.

Spark arrays are immutable, so appending one element copies the array; a plain
fold that collects its output is quadratic in the stroke length.  The fold is
therefore *blocked*: the array is cut into about sqrt(n) blocks, an inner fold
collects each block's output, and the outer fold collects whole blocks.  That
bounds a stroke of n points at O(n^1.5) element copies (about 10^6 for 10,000
points instead of 5 * 10^7), while short strokes pay almost nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from inkframe.functions.geometry import COORD_TYPE
from inkframe.session import limit_batches

DEFAULT_ALPHA = Decimal("0.8")
DEFAULT_TAU = 2


# Coordinates have four decimals; the fold works on them as exact integers in
# units of 10^-4, which keeps every step in cheap long arithmetic.
SCALE = 10_000


def _dec(value):
    """Parameters are exact decimals; tau may also be a column (one value per row)."""
    if isinstance(value, (Column, Decimal)):
        return value
    return Decimal(str(value))


def _alpha_units(alpha) -> tuple[int, int]:
    """alpha as an integer numerator over a power-of-ten denominator."""
    alpha = _dec(alpha)
    exp = -alpha.as_tuple().exponent if alpha.as_tuple().exponent < 0 else 0
    den = 10 ** exp
    return int(alpha * den), den


def _div_round_half_away(num: Column, den: int) -> Column:
    """Exact integer num / den, rounded half away from zero (den > 0).

    The quotient is formed in double: the true value of (2|num| + den) / 2den
    is never closer than 1/(2 den) to an integer it does not equal, far above
    double rounding error for coordinates below 10^4, so floor/ceil are exact.
    Only one branch of the CASE is evaluated per step.
    """
    if den == 1:
        return num
    d2 = float(2 * den)
    return F.when(num >= 0, F.floor((num * 2 + den) / F.lit(d2))) \
        .otherwise(F.ceil((num * 2 - den) / F.lit(d2)))


def _smooth_step(prev: Column, raw: Column, units) -> Column:
    """round4(alpha * prev + (1 - alpha) * raw) on scaled integers."""
    a, den = units
    if a == 0:
        return raw
    num = prev * a + raw * (F.lit(den) - a)
    return _div_round_half_away(num, den)


def _far_enough(dx: Column, dy: Column, tau, metric: str) -> Column:
    """Thinning test between a candidate and the last kept point (scaled units).

    ``euclid``: distance strictly greater than tau, with the exact decimal
    differences converted to double before squaring and taking the root.
    ``square``: either axis moved by at least tau, compared exactly.
    """
    if metric == "euclid":
        ddx = dx.cast("double") / F.lit(float(SCALE))
        ddy = dy.cast("double") / F.lit(float(SCALE))
        limit = tau.cast("double") if isinstance(tau, Column) else F.lit(float(tau))
        return F.sqrt(ddx * ddx + ddy * ddy) > limit
    if metric == "square":
        limit = ((tau * SCALE).cast("long") if isinstance(tau, Column)
                 else F.lit(int(_dec(tau) * SCALE)))
        return F.greatest(F.abs(dx), F.abs(dy)) >= limit
    raise ValueError(f"unknown thinning metric {metric!r}")


def _point(pos: Column, x: Column, y: Column) -> Column:
    return F.struct(pos.alias("pos"), x.alias("x"), y.alias("y"))


def _to_units(p: Column) -> Column:
    return _point(p["pos"], (p["x"] * SCALE).cast("long"), (p["y"] * SCALE).cast("long"))


def _from_units(arr: Column) -> Column:
    def conv(v: Column) -> Column:
        return (v.cast("decimal(18,0)") / F.lit(SCALE)).cast(COORD_TYPE)
    return F.transform(arr, lambda p: _point(p["pos"], conv(p["x"]), conv(p["y"])))


Decide = Callable[[Column], Column]
Advance = Callable[[Column, Column, Column], dict[str, Column]]


def blocked_scan(items: Column, init: dict[str, Column], advance: Advance,
                 decide: Decide, first_out: Column, skip: int = 1) -> Column:
    """Sequential scan over ``items`` after the first ``skip``, in O(n^1.5).

    The state carries one *pending* point (``ppos`` with the smoothed
    ``sx, sy``): the latest item after its update.  Each step first decides from the state alone
    whether the pending point is emitted (``decide(state)``), then computes the
    next state with ``advance(state, item, emitted)``.  Deciding one step late
    means every new value is computed once per step and only read back as a
    state field, which keeps the interpreted lambda small.  ``first_out`` is
    always emitted first; ``init`` is the state right after it (no pending
    point).  Items reach ``advance`` and the output leaves in scaled integer
    units.  ``items`` must be a column reference (read once per block).
    """
    n = F.greatest(F.size(items) - skip, F.lit(0))
    block = F.greatest(F.ceil(F.sqrt(n.cast("double"))), F.lit(1)).cast("int")
    n_blocks = F.ceil(n / block).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(n_blocks - 1, F.lit(0)))
    blocks = F.filter(F.transform(starts, lambda b: F.transform(
        F.slice(items, b * block + 1 + skip, block), _to_units)), lambda blk: F.size(blk) > 0)
    empty = F.slice(F.array(first_out), 1, 0)
    names = list(init) + ["ppos"]

    def pending(state: Column) -> Column:
        return _point(state["ppos"], state["sx"], state["sy"])

    def emitted(state: Column) -> Column:
        return state["ppos"].isNotNull() & decide(state)

    def outer(acc: Column, blk: Column) -> Column:
        inner_init = F.struct(*[acc[k].alias(k) for k in names], empty.alias("_out"))

        def inner(state: Column, item: Column) -> Column:
            emit = emitted(state)
            nxt = advance(state, item, emit)
            out = F.when(emit, F.array_append(state["_out"], pending(state))) \
                .otherwise(state["_out"])
            return F.struct(*[nxt[k].alias(k) for k in names], out.alias("_out"))

        res = F.aggregate(blk, inner_init, inner)
        return F.struct(*[res[k].alias(k) for k in names],
                        F.array_append(acc["_outs"], res["_out"]).alias("_outs"))

    def finish(acc: Column) -> Column:
        tail = F.when(emitted(acc), F.array(pending(acc))).otherwise(empty)
        return F.concat(F.flatten(acc["_outs"]), tail)

    outer_init = F.struct(*[v.alias(k) for k, v in init.items()],
                          F.lit(None).cast("int").alias("ppos"),
                          F.array(empty).alias("_outs"))
    return F.concat(F.array(first_out), F.aggregate(blocks, outer_init, outer, finish))


def _first_units(pts: Column) -> Column:
    return _to_units(F.element_at(pts, 1))


def smoothed_array(pts: Column, alpha=DEFAULT_ALPHA) -> Column:
    """Exponentially smoothed copy of a packed point array (same length).

    ``pts`` must be a column reference (it is read once per block).
    """
    alpha = _dec(alpha)
    if alpha == 0:
        return pts
    units = _alpha_units(alpha)
    first = _first_units(pts)

    def advance(state: Column, p: Column, emit: Column) -> dict[str, Column]:
        sx = _smooth_step(state["sx"], p["x"], units)
        sy = _smooth_step(state["sy"], p["y"], units)
        return {"sx": sx, "sy": sy, "ppos": p["pos"]}

    scan = blocked_scan(pts, {"sx": first["x"], "sy": first["y"]}, advance,
                        lambda state: F.lit(True), first)
    return F.when(F.size(pts) >= 1, _from_units(scan))


def thinned_array(pts: Column, alpha=DEFAULT_ALPHA, tau=DEFAULT_TAU,
                  metric: str = "euclid") -> Column:
    """Smooth and thin a packed point array in a single pass.

    Point 1 is always kept; a later point is kept when it is far enough from
    the last kept point (see ``metric``).  The last point is not forced in.
    Kept points carry their original ``pos`` and smoothed coordinates.  With
    ``alpha=0`` this thins the input as it is.  ``pts`` must be a column
    reference.
    """
    units = _alpha_units(_dec(alpha))
    first = _first_units(pts)

    def decide(state: Column) -> Column:
        return _far_enough(state["sx"] - state["kx"], state["sy"] - state["ky"], tau, metric)

    def advance(state: Column, p: Column, emit: Column) -> dict[str, Column]:
        sx = _smooth_step(state["sx"], p["x"], units)
        sy = _smooth_step(state["sy"], p["y"], units)
        return {"sx": sx, "sy": sy,
                "kx": F.when(emit, state["sx"]).otherwise(state["kx"]),
                "ky": F.when(emit, state["sy"]).otherwise(state["ky"]),
                "ppos": p["pos"]}

    init = {"sx": first["x"], "sy": first["y"], "kx": first["x"], "ky": first["y"]}
    scan = blocked_scan(pts, init, advance, decide, first)
    return F.when(F.size(pts) >= 1, _from_units(scan))


# ---------------------------------------------------------------- Arrow kernel

def scan_strokes(starts: np.ndarray, lengths: np.ndarray, points: np.ndarray, a: np.ndarray, den: int,
                 tau: np.ndarray, metric: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Smooth many strokes at once and thin them unless ``metric`` is None.

    ``points`` holds x and y of all strokes in units of 10^-4; stroke k has ``lengths[k]`` of
    them from ``starts[k]`` on, its weight of the history is ``a[k] / den``.  All strokes step
    together: one numpy operation takes each of them from its i-th point to the next.  The
    arithmetic is on integers, rounded half away from zero, exactly as in the JVM fold.
    Returns the smoothed points and which of them are kept.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, a, tau = starts[order], lengths[order], a[order], tau[order]
    # How many strokes have an i-th point; with the longest first, they are the first ones.
    steps = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    if den > 10**10:  # more decimals of alpha than 64 bits hold
        points, a = points.astype(object), a.astype(object)
    smoothed, keep = points.copy(), np.full(points.shape[1], metric is None)
    last = kept = points[:, starts[: steps[0] if len(steps) else 0]]
    keep[starts[: last.shape[1]]] = True
    for i, n in enumerate(steps[1:], 1):
        at = starts[:n] + i
        moved = a[:n] * last[:, :n] + (den - a[:n]) * points[:, at]
        last = np.where(moved < 0, -((den - 2 * moved) // (2 * den)), (2 * moved + den) // (2 * den))
        smoothed[:, at] = last
        if metric:
            kept = kept[:, :n]
            step = (last - kept).astype(np.int64)
            if metric == "euclid":
                dx, dy = step / SCALE
                far = np.sqrt(dx * dx + dy * dy) > tau[:n]
            else:
                far = np.abs(step).max(axis=0) >= np.rint(tau[:n] * SCALE)
            keep[at[far]] = True
            kept = np.where(far, last, kept)
    return smoothed.astype(np.int64), keep


def decimal_units(column: pa.Array) -> np.ndarray:
    """A decimal(8,4) column in units of 10^-4; what stands for null is open."""
    column = column.cast(pa.decimal128(8, 4))
    return np.frombuffer(column.buffers()[1], np.int64).reshape(-1, 2)[column.offset : column.offset + len(column), 0]


def _decimals(units: np.ndarray) -> pa.Array:
    wide = np.stack([units, units >> 63], axis=1)
    return pa.Array.from_buffers(pa.decimal128(8, 4), len(units), [None, pa.py_buffer(wide)])


def thin_with_arrow(packed: DataFrame, alpha=DEFAULT_ALPHA, tau=DEFAULT_TAU,
                    metric: str = "euclid", col: str = "pts", out: str = "kept",
                    smooth_only: bool = False, alpha_col: str | None = None,
                    tau_col: str | None = None) -> DataFrame:
    """The smoothing/thinning fold over Arrow batches of packed strokes (``mapInArrow``).

    Same results as :func:`thinned_array`, linear in the stroke length.  Adds ``out`` and
    keeps every input column; a stroke with a missing coordinate gets null.  With
    ``alpha_col``/``tau_col`` the parameters are read per row (alpha as a decimal), so one
    pass can evaluate a grid.  Batches are limited in bytes, as strokes differ much in length.
    """
    limit_batches(packed.sparkSession)
    if alpha_col is not None:
        den = 10 ** packed.schema[alpha_col].dataType.scale
        given = packed.withColumn("_a", (F.col(alpha_col) * den).cast("long")).withColumn("_t", F.col(tau_col).cast("double"))
    else:
        a, den = _alpha_units(_dec(alpha))
        given = packed
    schema = StructType([*given.schema.fields, StructField(out, given.schema[col].dataType)])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strokes = batch.column(col)
            lengths = np.asarray(pc.list_value_length(strokes).fill_null(0), dtype=np.int64)
            ends = np.cumsum(lengths)
            points = strokes.flatten()
            x, y = points.field("x"), points.field("y")
            missing = np.concatenate([[0], np.cumsum(np.asarray(x.is_null()) | np.asarray(y.is_null()))])
            whole = missing[ends] == missing[ends - lengths]
            alphas = np.asarray(batch.column("_a")) if alpha_col else np.full(len(batch), a)
            taus = np.asarray(batch.column("_t")) if alpha_col else np.full(len(batch), float(tau))
            smoothed, keep = scan_strokes((ends - lengths)[whole], lengths[whole], np.stack([decimal_units(x), decimal_units(y)]),
                                          alphas[whole], den, taus[whole], None if smooth_only else metric)
            at = np.flatnonzero(keep)
            offsets = np.searchsorted(at, np.concatenate([[0], ends])).astype(np.int32)
            kept = pa.StructArray.from_arrays([points.field("pos").take(pa.array(at)), _decimals(smoothed[0, at]),
                                               _decimals(smoothed[1, at])], names=["pos", "x", "y"])
            known = whole & np.asarray(strokes.is_valid())
            yield batch.append_column(out, pa.ListArray.from_arrays(pa.array(offsets), kept, mask=pa.array(~known)))

    return given.mapInArrow(kernel, schema).drop("_a", "_t")
