"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal.  The quotient-difference
transform with shifts (dqds) then finds the squared singular values to high
relative accuracy: it never subtracts except for the shifts.  The vector of
each comes from a twisted factorisation: elimination from both ends meets where
the remainder is smallest, and the vector is read off outwards from there.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)
#: Relative distance below which vectors are made orthogonal to each other explicitly.
CLOSE = 1e-3


def reflector(x: np.ndarray) -> np.ndarray:
    """h with (1 - h h^T) x a multiple of the first unit vector."""
    h = x.copy()
    h[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(h)
    return h * (np.sqrt(2) / norm) if norm else h


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with r = U B V^T for orthogonal U and V."""
    b, d = r.astype(float), len(r)
    v = np.eye(d)
    for k in range(d - 1):
        h = reflector(b[k:, k])
        b[k:, k:] -= np.outer(h, h @ b[k:, k:])
        if k < d - 2:
            h = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= np.outer(b[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= np.outer(v[:, k + 1:] @ h, h)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One dqds step: new q and e, the smallest remainder before the last one, and the last."""
    new_q, new_e = [], []
    d, least = q[0] - shift, np.inf
    for k in range(len(e)):
        least = min(least, d)
        if d < 0:
            break
        x = d + e[k] or TINY
        t = q[k + 1] / x
        new_q.append(x)
        new_e.append(e[k] * t)
        d = d * t - shift
    return [*new_q, d], new_e, least, d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Eigenvalues of B^T B for an upper bidiagonal B, largest first."""
    out: list[float] = []
    blocks = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        if q and q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # small values are found at the end
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (total + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # smallest eigenvalue of the last two rows; lowered until nothing turns negative
            a, c = q[-2] + (e[-2] if len(e) > 1 else 0), q[-1] + e[-1]
            product = q[-2] * q[-1] + (e[-2] * c if len(e) > 1 else 0)
            shift = product / ((a + c) / 2 + np.hypot((a - c) / 2, np.sqrt(q[-2] * e[-1])))
            while True:
                new_q, new_e, least, last = _shifted(q, e, shift)
                if least >= 0 and last >= 0:
                    break
                late = least >= 0 and shift + last > 0
                shift = (shift + last) * (1 - 4 * EPS) if late else shift / 4 if shift > EPS * q[-1] else 0.0
            q, e, total = new_q, new_e, total + shift
        out += [total + x for x in q]
    return np.sort(np.array(out))[::-1]


def _twists(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """B^T B - value eliminated from the top and from the bottom: the factors of
    both, and for each row the remainder if they meet there."""
    n = len(diagonal)
    d, ratio = diagonal ** 2, upper / diagonal[:-1]
    top, bottom = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)
    s = -value
    for i in range(n - 1):
        top[i] = s
        pivot = s + d[i] or TINY
        down[i] = ratio[i] * d[i] / pivot
        s = down[i] * ratio[i] * s - value
    top[-1] = s
    p = d[-1] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = p
        p = p or TINY
        pivot = d[i] * ratio[i] ** 2 + p or TINY
        up[i] = ratio[i] * d[i] / pivot
        p = p * d[i] / pivot - value
    bottom[0] = p
    return down, up, top + bottom + value


def _from_twist(down: np.ndarray, up: np.ndarray, at: int) -> np.ndarray:
    z = np.ones(len(down) + 1)
    z[:at] = np.cumprod(-down[:at][::-1])[::-1]
    z[at + 1:] = np.cumprod(-up[at:])
    return z / np.linalg.norm(z)


def eigenvectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B^T B for its largest ``values``, as columns."""
    # a zero on the diagonal is moved by less than rounding does
    least = EPS ** 2 * max(np.abs(diagonal).max(), TINY)
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    out = np.empty((len(diagonal), len(values)))
    for k, value in enumerate(values):
        down, up, rest = _twists(diagonal, upper, value)
        near = [j for j in range(k) if values[j] - value <= CLOSE * values[j]]
        best = 0.0
        for at in np.argsort(np.abs(rest)):
            z = _from_twist(down, up, at)
            for _ in range(2 if near else 0):
                z = z - out[:, near] @ (out[:, near].T @ z)
            if (norm := np.linalg.norm(z)) > best:
                best, out[:, k] = norm, z / norm
            if best > 0.1:
                break
    return out


def right_singular_vectors(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r``, those that are zero but for
    rounding left out, and the right singular vectors as columns."""
    scale = float(np.abs(r).max()) if r.size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((len(r), 0))
    diagonal, upper, v = bidiagonal(r / scale)
    values = squared_singular_values(diagonal, upper)[:most]
    values = values[values > (len(r) * EPS) ** 2 * values[0]]
    return values * scale ** 2, v @ eigenvectors(diagonal, upper, values)
