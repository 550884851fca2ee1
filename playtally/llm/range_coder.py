"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: each id's frequency so far (order 0), the id
that usually follows the previous one (order 1), and the id that usually follows the previous two (order 2). Weights
are learned per combination of the two contexts' confidence levels. The model resets for each block, and the decoder
replays the encoder's updates, so no frequency table is stored.

A block is split into *lanes* of consecutive ids. Each lane has its own coder state, but all lanes share the model and
advance in lockstep, so one vectorized NumPy operation encodes thousands of ids.
"""

import struct

import numpy as np

from playtally.llm.arrays import lengths_to_offsets

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
# Every id has a minimum frequency of 1, and half of the total is reserved for the ids that actually occur.
MAX_ID = 2 ** (_FREQUENCY_BITS - 1) - 1

_IDS_PER_LANE = 512
_STEPS_PER_REFRESH = 64
_CONFIDENCE_LEVELS = 4
_NUM_MIXING_CONTEXTS = 2 * _CONFIDENCE_LEVELS**2
_HEADER = struct.Struct("<II")
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(2**32)
# Confidence deltas for an incorrect and a correct prediction, indexed by the context's current confidence level.
_CONFIDENCE_CHANGE = np.array([[0, -1, -1, -1], [1, 1, 1, 0]]).T.ravel()


class _Predictor:
    """Stores one predicted id per context, with its confidence in the low two bits. A miss at zero replaces the id."""

    def __init__(self, n_contexts: int) -> None:
        self._slots = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._held = contexts, self._slots.take(contexts).astype(
            np.int64
        )
        self.expected, self.confidence = self._held >> 2, self._held & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the slots and return a mask of correct predictions. If lanes share a context, the last write wins."""
        is_correct = self.expected == ids
        outcome = 2 * self.confidence + is_correct
        replacement = ((ids << 2) - self._held) * (outcome == 0)
        self._slots[self._contexts] = (
            self._held + _CONFIDENCE_CHANGE.take(outcome) + replacement
        ).astype(np.int32)
        return is_correct


class _Model:
    """The mixture distribution of each lane's next id, in integers so that results are identical across machines."""

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._order_1 = _Predictor(alphabet_size)
        self._order_2 = _Predictor(2**_CONTEXT_BITS)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._wins = np.ones((_NUM_MIXING_CONTEXTS, 3), np.int64)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._unseen = [np.arange(alphabet_size)]
        self._steps = 0
        self._refresh()
        self._counts[:] = 0
        self._predict()

    def _refresh(self) -> None:
        """Recompute frequencies from the id counts, and mixing weights from each order's win counts."""
        self._counts += np.bincount(
            np.concatenate(self._unseen), minlength=len(self._counts)
        )
        self._unseen = []
        remaining_mass = 2**_FREQUENCY_BITS - len(self._counts)
        self._frequencies = 1 + self._counts * remaining_mass // self._counts.sum()
        self._below = lengths_to_offsets(self._frequencies)
        self._id_at = None
        self._weights = (
            self._wins * (2**_WEIGHT_BITS - 1) // self._wins.sum(axis=1, keepdims=True)
        ).T.copy()
        self._weights[0] = 2**_WEIGHT_BITS - self._weights[1] - self._weights[2]
        self._weights[1:] <<= _FREQUENCY_BITS

    def _predict(self) -> None:
        o1, o2 = self._order_1, self._order_2
        o1.look_up(self._last)
        o2.look_up((self._before_last * 40_503 + self._last) & (2**_CONTEXT_BITS - 1))
        self._situation = 2 * (o1.confidence * _CONFIDENCE_LEVELS + o2.confidence) + (
            o1.expected == o2.expected
        )
        self._scale, self._mass_1, self._mass_2 = (
            weights.take(self._situation) for weights in self._weights
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's coding interval: the cumulative mass of all smaller ids, and its own mass."""
        pred1 = self._order_1.expected
        pred2 = self._order_2.expected
        start = (
            self._scale * self._below.take(ids)
            + self._mass_1 * (pred1 < ids)
            + self._mass_2 * (pred2 < ids)
        )
        size = (
            self._scale * self._frequencies.take(ids)
            + self._mass_1 * (pred1 == ids)
            + self._mass_2 * (pred2 == ids)
        )
        return start.view(np.uint64), size.view(np.uint64)

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point, by order-0 lookup after subtracting the context masses."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        pred1 = self._order_1.expected
        pred2 = self._order_2.expected
        offset1 = (
            points
            - self._scale * self._below.take(pred1)
            - self._mass_2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self._scale * self._below.take(pred2)
            - self._mass_1 * (pred1 <= pred2)
        )
        ctx_mass = np.minimum(np.maximum(offset1, 0), self._mass_1) + np.minimum(
            np.maximum(offset2, 0), self._mass_2
        )
        return self._id_at.take(
            ((points - ctx_mass) / self._scale).astype(np.int64)
        ).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Record a win for the highest order that predicted correctly, then advance to the next step."""
        best_order = np.maximum(self._order_1.learn(ids), 2 * self._order_2.learn(ids))
        self._wins += np.bincount(
            3 * self._situation + best_order, minlength=3 * _NUM_MIXING_CONTEXTS
        ).reshape(-1, 3)
        self._unseen.append(ids)
        self._before_last, self._last = self._last, ids
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()
        self._predict()


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``n_ids`` ids."""
    lanes = -(-n_ids // _IDS_PER_LANE)
    return lanes, -(-n_ids // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of ids, each at most ``MAX_ID``."""
    alphabet_size, (lanes, steps) = int(ids.max()) + 1, _block_shape(len(ids))
    if alphabet_size > MAX_ID + 1:
        raise ValueError(f"ids above {MAX_ID} cannot be coded")
    model = _Model(alphabet_size, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # One column of output words per lane, after a padding row. Using 64 bits defers carry propagation to the end.
    words = np.zeros((steps + 3, lanes), np.uint64)
    flat_words = words.reshape(-1)
    write_pos = np.arange(lanes)

    def emit_words(lane_indices: np.ndarray) -> None:
        write_pos[lane_indices] += lanes
        flat_words[write_pos[lane_indices]] = low[lane_indices] >> _WORD_BITS
        low[lane_indices] <<= _WORD_BITS
        width[lane_indices] <<= _WORD_BITS

    for step_ids in (
        np.pad(ids, (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T.astype(np.int64, order="C")
    ):
        start, size = model.interval(step_ids)
        unit = width >> _TOTAL_BITS
        offset = unit * start
        low += offset
        flat_words[write_pos[low < offset]] += 1
        width[:] = unit * size
        emit_words(np.flatnonzero(width < _WORD))
        model.learn(step_ids)
    for _ in range(2):
        emit_words(np.arange(lanes))

    lengths = write_pos // lanes
    max_length = int(lengths.max())
    for row in range(max_length, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    payload = words[1 : max_length + 1].T[np.arange(max_length) < lengths[:, None]]
    return (
        _HEADER.pack(len(ids), alphabet_size)
        + lengths.astype("<u2").tobytes()
        + payload.astype("<u4").tobytes()
    )


def decode_block(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode_block`` back into the original ids."""
    n_ids, alphabet_size = _HEADER.unpack_from(encoded)
    lanes, steps = _block_shape(n_ids)
    model = _Model(alphabet_size, lanes)
    words = np.frombuffer(encoded, "<u4", offset=_HEADER.size + 2 * lanes).astype(
        np.uint64
    )
    read_pos = (
        lengths_to_offsets(np.frombuffer(encoded, "<u2", lanes, _HEADER.size))[:-1] + 2
    )
    offset = words[read_pos - 2] << _WORD_BITS | words[read_pos - 1]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    ids = np.empty((steps, lanes), "<u4")
    for step in range(steps):
        unit = width >> _TOTAL_BITS
        ids[step] = step_ids = model.find((offset // unit).view(np.int64))
        start, size = model.interval(step_ids)
        offset -= unit * start
        width = unit * size
        refill_lanes = np.flatnonzero(width < _WORD)
        offset[refill_lanes] = (
            offset[refill_lanes] << _WORD_BITS | words[read_pos[refill_lanes]]
        )
        width[refill_lanes] <<= _WORD_BITS
        read_pos[refill_lanes] += 1
        model.learn(step_ids)
    return ids.T.reshape(-1)[:n_ids]
