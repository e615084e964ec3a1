"""Forward-backward over one long chain of labels, vectorised over blocks of the chain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainSums:
    """What forward-backward finds: the probability of every label at every place, the expected number of moves
    between labels, and the logarithm of the summed weight of all labellings."""

    labels: np.ndarray
    moves: np.ndarray
    log_total: float


def _scaled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)
    return x / total, total


def forward_backward(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> ChainSums:
    """Label probabilities of a chain from its scores (place x label) and the scores of moves (from x to).

    ``starts`` marks the places where a new, independent chain begins.  The chain is cut into blocks:
    the effect of each block is a small matrix, found for all blocks at once; passing through these gives what enters
    every block from both sides.  The result is exact.
    """
    n, k = scores.shape
    if not n:
        return ChainSums(np.zeros((0, k)), np.zeros((k, k)), 0.0)
    side = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // side)
    top = scores.max(axis=1, keepdims=True)
    weight = np.ones((blocks * side, k))
    weight[:n] = np.exp(scores - top)
    fresh = np.ones(blocks * side, bool)
    fresh[:n] = starts
    fresh[0] = True
    weight = np.ascontiguousarray(weight.reshape(blocks, side, k).transpose(1, 0, 2))
    fresh = np.ascontiguousarray(fresh.reshape(blocks, side).T)
    move = np.exp(moves)

    effect = np.tile(np.eye(k), (blocks, 1, 1))
    for step in range(side):
        moved = effect @ move
        new = fresh[step]
        if new.any():
            moved[new] = effect[new].sum(axis=2, keepdims=True) / k
        effect, _ = _scaled(moved * weight[step][:, None, :])
    ahead, behind = np.full((blocks, k), 1 / k), np.full((blocks, k), 1 / k)
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ effect[b - 1]
        ahead[b] /= ahead[b].sum()
    for b in range(blocks - 1, 0, -1):
        behind[b - 1] = effect[b] @ behind[b]
        behind[b - 1] /= behind[b - 1].sum()

    forward, scale = np.empty((side, blocks, k)), np.empty((side, blocks, 1))
    state = ahead
    for step in range(side):
        moved = np.where(fresh[step][:, None], state.sum(axis=1, keepdims=True) / k, state @ move)
        state, scale[step] = _scaled(moved * weight[step])
        forward[step] = state
    backward = np.empty((side, blocks, k))
    state = behind
    for step in range(side - 1, -1, -1):
        backward[step] = state
        passed = state * weight[step]
        state, _ = _scaled(np.where(fresh[step][:, None], passed.sum(axis=1, keepdims=True) / k, passed @ move.T))

    def in_order(x: np.ndarray) -> np.ndarray:
        return x.transpose(1, 0, 2).reshape(blocks * side, -1)[:n]

    forward, backward, scale = in_order(forward), in_order(backward), in_order(scale)
    labels, _ = _scaled(forward * backward)
    before, after = forward[:-1], (backward * in_order(weight))[1:]
    inside = ~np.asarray(starts[1:], bool)
    before, after = before[inside], after[inside]
    pairs = ((before @ move) * after).sum(axis=1, keepdims=True)
    return ChainSums(labels, move * ((before / pairs).T @ after), float(np.log(scale).sum() + top.sum()))
