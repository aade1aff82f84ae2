"""Distributed solver for the normal equations of a regression with one coefficient per team.

There is one unknown per team, so the unknowns stay partitioned in blocks. MLlib's linear models would hold
them all in one vector on a single machine.
"""

import math
import sys
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

from matchrank.scaling.block_graph import Arrays, BlockGraph

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 5_000


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge to its tolerance."""


def solve_on_graph(
    graph: BlockGraph, abs_tol: float, rel_tol: float = 0.0, edges: RDD | None = None
) -> None:
    """Solve ``(diag(diagonal) - weight - tilt tilt') x = residual`` and store x as each team's ``solution``.

    The symmetric ``weight`` is a column of ``edges`` (by default the graph's own); the other inputs are team
    columns. Uses the conjugate gradient method with a diagonal preconditioner, in the Chronopoulos and
    Gear (1989) variant, which computes all inner products in a single pass over the edges per iteration.
    Stops when no residual exceeds ``abs_tol``, or when the residual norm falls to ``rel_tol`` of its initial value.
    """
    # These initial values make the first search direction the preconditioned residual.
    prepare_fn = _start
    prev_sq_norm = math.inf
    step_size = math.inf
    target_sq_norm = None
    for _ in range(_MAX_ITERATIONS):
        metrics = graph.step(
            lambda teams: {"probe": teams["residual"] / teams["diagonal"]},
            lambda pairings: [
                ("from_opponents", pairings["weight"] * pairings.other("probe"))
            ],
            lambda _teams, sums: {"from_opponents": sums["from_opponents"]},
            _inner_products,
            prepare=prepare_fn,
            edges=edges,
        )
        sq_norm, curvature, rank_one_dot = (
            sum(metrics[name].tolist()) for name in ("norm", "curvature", "lean")
        )
        if not math.isfinite(sq_norm):
            raise ConvergenceError(
                "the scores are too large to be squared in double precision"
            )
        target_sq_norm = (
            rel_tol**2 * sq_norm if target_sq_norm is None else target_sq_norm
        )
        if metrics["largest"].max() <= abs_tol or sq_norm <= target_sq_norm:
            return
        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        step_size = sq_norm / (curvature - rank_one_dot**2 - beta * sq_norm / step_size)
        prepare_fn = partial(_apply_step, beta, step_size, rank_one_dot)
    raise ConvergenceError(
        f"a residual is still {metrics['largest'].max()} after {_MAX_ITERATIONS} steps"
    )


def _start(teams: Arrays) -> Arrays:
    return dict.fromkeys(
        ("solution", "direction", "image"), np.zeros(len(teams["residual"]))
    )


def _inner_products(teams: Arrays) -> Arrays:
    residual = teams["residual"]
    preconditioned = residual / teams["diagonal"]
    return {
        "largest": np.abs(residual).max(initial=0),
        "norm": np.sum(preconditioned * residual),
        "curvature": np.sum(preconditioned * (residual - teams["from_opponents"])),
        "lean": np.sum(preconditioned * teams["tilt"]),
    }


def _apply_step(carried: float, length: float, lean: float, teams: Arrays) -> Arrays:
    """Apply a CG update with beta ``carried`` and step size ``length``; ``image`` is the matrix-direction product."""
    direction = teams["residual"] / teams["diagonal"] + carried * teams["direction"]
    matvec = (
        teams["residual"]
        - teams["from_opponents"]
        - lean * teams["tilt"]
        + carried * teams["image"]
    )
    return {
        "direction": direction,
        "image": matvec,
        "solution": teams["solution"] + length * direction,
        "residual": teams["residual"] - length * matvec,
    }
