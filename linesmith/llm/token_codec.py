"""An adaptive context-mixing range coder for token ids.

A block is cut into equal lanes that are coded in step. All lanes share one model, which starts
afresh with each block, and which the decoder rebuilds from the ids it has decoded so far:

- order 0: how often each id has occurred;
- order 1 and 2: the id that last followed the previous one or two ids.

The mixture gives each order a weight: how often it was the highest one to be right after the same
two runs of successes. An id is coded by the highest order that predicts it, so only ids that neither
order 1 nor 2 predicts are looked up among the counts. Every lane is written by a carry-less 64-bit
range coder that puts out 16-bit digits.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_TOP, _BOTTOM = _U(1) << _U(48), _U(1) << _U(40)
_WEIGHT_BITS = 14  # the weights of the three orders add up to this power of two
_SHARES = 16  # order-0 shares for each id of the vocabulary, at least
_REFRESH = 16  # steps between order-0 shares, once that many are done
_RUN_BITS = 3
_RUNS = 1 << _RUN_BITS  # runs of successes that are told apart
_CASES = 2 * _RUNS * _RUNS  # both runs, and whether the predictions are equal
_PAIRS = 1 << 17  # slots for contexts of two ids
_MAX_LANES, _LANE_IDS = 4096, 256


class _Model:
    """Arrays of two rows hold order 1 and order 2."""

    def __init__(self, vocabulary: int, lanes: int, searched: bool):
        self.count = np.zeros(vocabulary, np.int64)
        self.share_bits = _U(max(vocabulary - 1, 1).bit_length() + _SHARES.bit_length() - 1)
        self.searched = searched
        # For each context the id that last followed it, shifted by _RUN_BITS, plus its run of successes.
        self.seen = np.zeros(vocabulary + _PAIRS, np.int32)
        # How often order 2, 1 and 0 coded an id in each case; order 1 never does if order 2 says the same.
        self.coded = np.ones((3, _CASES))
        self.coded[1, _CASES // 2:] = 0
        self.slot, self.older = np.zeros((2, lanes), np.int64), np.zeros(lanes, np.int64)
        self.fresh, self.steps = [], 0
        self._share()

    def _share(self) -> None:
        """Deals the order-0 shares by the counts, at least one to each id."""
        spare = (1 << int(self.share_bits)) - len(self.count)
        self.share = 1 + (self.count * (spare / max(self.count.sum(), 1))).astype(np.uint32)
        self.sums = np.cumsum(self.share, dtype=np.uint32) - self.share
        if self.searched:
            ids = np.arange(len(self.count), dtype=np.min_scalar_type(len(self.count)))
            self.owner = np.repeat(ids, self.share)

    def predict(self) -> None:
        """Sets the two predicted ids of every lane, its case, and the orders' weights in each case."""
        mixed = self.slot[0] * 40503
        self.slot[1] = (mixed + (self.older >> 5) & (_PAIRS - 1)) + len(self.count)
        self.older = mixed
        self.entry = self.seen[self.slot]
        self.guess, self.run = self.entry >> _RUN_BITS, self.entry & (_RUNS - 1)
        same = self.guess[0] == self.guess[1]
        self.case = self.run[0] + (self.run[1] << _RUN_BITS) + same * np.int32(_CASES // 2)
        odds = self.coded[:2] / self.coded.sum(axis=0)
        high = (odds * ((1 << _WEIGHT_BITS) - 3)).astype(_U) + _U(1)
        self.weight = np.concatenate([high, (_U(1 << _WEIGHT_BITS) - high[0] - high[1])[None]]).ravel()
        self.begin = np.concatenate([high[0] * _U(0), high[0], high[0] + high[1]])

    def learn(self, ids: np.ndarray, coder: np.ndarray) -> None:
        """Take in the next id of every lane, and by which order in which case it was coded."""
        short = ids.astype(np.int32)
        kept = self.entry - (self.run + 1 >> 1)
        kept += ((short << _RUN_BITS) - kept) * (self.run < 2)
        kept += (self.entry + (self.run < _RUNS - 1) - kept) * (self.guess == short)
        self.seen[self.slot] = kept
        self.coded += np.bincount(coder, minlength=self.coded.size).reshape(self.coded.shape)
        self.slot[0] = ids
        self.fresh.append(ids)
        self.steps += 1
        if self.steps % _REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self.count += np.bincount(np.concatenate(self.fresh), minlength=len(self.count))
            self._share()
            self.fresh.clear()


def _shape(n: int) -> tuple[int, int]:
    lanes = min(max(n // _LANE_IDS, 1), _MAX_LANES)
    return lanes, -(-n // lanes)


def _settle(low: np.ndarray, size: np.ndarray, lanes: np.ndarray | None = None) -> np.ndarray:
    """The lanes (of ``lanes``) that have a digit to put out; narrows those that straddle one for too long."""
    lanes = np.flatnonzero(size < _TOP) if lanes is None else lanes[np.flatnonzero(size[lanes] < _TOP)]
    if not len(lanes):
        return lanes
    begin, width = low[lanes], size[lanes]
    straddling = (begin ^ (begin + width)) >= _TOP
    narrow = np.flatnonzero(straddling & (width < _BOTTOM))
    size[lanes[narrow]] = (~begin[narrow] + _U(1)) & (_BOTTOM - _U(1))
    straddling[narrow] = False
    return lanes[np.flatnonzero(~straddling)]


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids below ``vocabulary``."""
    if not len(ids):
        return b""
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes, searched=False)
    low, size = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    digits, owners = [], []
    for row in grid:
        model.predict()
        now = row.astype(np.int64)
        by_one, by_two = model.guess == row
        counted = ~(by_one | by_two)
        coder = model.case + (counted * np.int64(2 * _CASES) + (by_one > by_two) * np.int64(_CASES))
        unit = size >> _U(_WEIGHT_BITS)
        low += unit * model.begin[coder]
        size = unit * model.weight[coder]
        rest = np.flatnonzero(counted)
        unit, sought = size[rest] >> model.share_bits, now[rest]
        low[rest] += unit * model.sums[sought]
        size[rest] = unit * model.share[sought]
        out = None
        while len(out := _settle(low, size, out)):
            ready = low[out]
            digits.append((ready >> _U(48)).astype(np.uint16))
            owners.append(out.astype(np.uint16))
            low[out] = ready << _U(16)
            size[out] <<= _U(16)
        model.learn(now, coder)
    for _ in range(4):
        digits.append((low >> _U(48)).astype(np.uint16))
        owners.append(np.arange(lanes, dtype=np.uint16))
        low <<= _U(16)
    owner = np.concatenate(owners)
    counts = np.bincount(owner, minlength=lanes).astype("<u4")
    return counts.tobytes() + np.concatenate(digits)[np.argsort(owner, kind="stable")].astype(
        "<u2").tobytes()


def decode(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given."""
    if not n:
        return np.zeros(0, np.uint32)
    lanes, steps = _shape(n)
    counts = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    digits = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes), np.zeros(4, "<u2")])
    at = np.cumsum(counts) - counts
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _U(16) | digits[at]
        at += 1
    model = _Model(vocabulary, lanes, searched=True)
    low, size = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    grid = np.zeros((steps, lanes), np.int64)
    for now in grid:
        model.predict()
        unit = size >> _U(_WEIGHT_BITS)
        point = code - low
        case = model.case.astype(np.int64)
        not_two = point >= unit * model.begin[case + _CASES]
        counted = point >= unit * model.begin[case + 2 * _CASES]
        coder = case + (not_two * np.int64(_CASES) + counted * np.int64(_CASES))
        now[:] = model.guess[1] + (model.guess[0] - model.guess[1]) * not_two
        low += unit * model.begin[coder]
        size = unit * model.weight[coder]
        rest = np.flatnonzero(counted)
        unit = size[rest] >> model.share_bits
        sought = model.owner.take(((code[rest] - low[rest]) // unit).view(np.int64), mode="clip").astype(np.int64)
        now[rest] = sought
        low[rest] += unit * model.sums[sought]
        size[rest] = unit * model.share[sought]
        out = None
        while len(out := _settle(low, size, out)):
            place = at[out]
            code[out] = code[out] << _U(16) | digits.take(place, mode="clip")
            at[out] = place + 1
            low[out] <<= _U(16)
            size[out] <<= _U(16)
        model.learn(now, coder)
    return grid.T.reshape(-1)[:n].astype(np.uint32)
