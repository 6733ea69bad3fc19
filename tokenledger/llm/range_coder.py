"""Encode a block of token ids as a self-contained, checksummed frame using adaptive range coding.

The coder uses a mixture of three context models: the frequency of each id (order 0), and the likely
successor of the previous id (order 1) and of the previous two (order 2). Mixture weights are learned
online. The decoder applies the same updates, so frames store no model and blocks are independent.

A block is split into *lanes* of consecutive ids. Each lane has its own coder state, and all advance in
lockstep over one shared model, so each step codes thousands of ids in a few vectorized operations.

Frame layout (all little-endian):

    header   "TLR1", then as uint32: number of ids, vocabulary size, CRC-32 of the ids
    lengths  uint16 per lane: its number of digits
    digits   uint32 each, concatenated in lane order
    trailer  uint32: CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from tokenledger.llm.grams import lengths_to_offsets

MAX_VOCABULARY = 2**19

_MAGIC = b"TLR1"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")

_IDS_PER_LANE = 512

# The order-0 model distributes 2^20 slots among the ids, and the three mixture weights sum to 2^8.
_SLOT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _SLOT_BITS + _WEIGHT_BITS

# Renormalization keeps a lane's range within these bounds by shifting out one digit when it gets too narrow.
_DIGIT_BITS = 32
_NARROWEST, _WIDEST = 2**30, 2**62

_PAIR_CONTEXTS = 2**18
_PAIR_HASH_MULTIPLIER = 40_503
_MIXER_CONTEXTS = 32
_STEPS_PER_WEIGHING, _STEPS_PER_RECOUNT = 16, 128


class CorruptBlockError(ValueError):
    """Raised when a frame is truncated, corrupted, or not in the expected format."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _SuccessorTable:
    """Lookup table with one predicted next id per context, maintained by majority vote.

    Each entry packs the predicted id in its high bits and a confidence counter in its low two bits.
    """

    def __init__(self, num_contexts: int) -> None:
        self._entries = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._held = contexts, self._entries.take(contexts)
        self.guess, self.confidence = self._held >> 2, self._held & 3

    def learn(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. A miss at zero confidence replaces the prediction."""
        evict = ~is_hit & (self.confidence == 0)
        votes = (is_hit & (self.confidence < 3)).view(np.int8) - (~is_hit ^ evict).view(
            np.int8
        )
        # When several lanes share a context, the last lane's write wins.
        self._entries[self._contexts] = (
            self._held + votes + (ids - self.guess << 2) * evict
        )


class _MixtureModel:
    """Mix the three orders into one cumulative distribution per lane, using only 32-bit integers.

    An id's frequency is its order-0 slot count times the order-0 weight, plus the full weight of each
    higher order that predicts it. Weights are tracked per mixer context: the confidence of both predictions
    and whether they agree. They follow each order's accumulated responsibility in that context, as in
    online expectation-maximization.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._orders = _SuccessorTable(vocab_size), _SuccessorTable(_PAIR_CONTEXTS)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted, self._steps = [], 0
        self._trials = np.full(_MIXER_CONTEXTS, 8)
        self._credits = np.full((2, _MIXER_CONTEXTS), 1 << _WEIGHT_BITS)
        self._last = np.zeros(num_lanes, np.int64)
        self._share_slots()
        self._share_weights()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's id, then update the model with those ids."""
        pred1, pred2 = (order.guess for order in self._orders)
        indices = ids.astype(np.int64)
        hits = (pred1 == ids, pred2 == ids)
        hit_weights = self._extra[0] * hits[0], self._extra[1] * hits[1]
        start = (
            self._base(indices)
            + self._extra[0] * (pred1 < ids)
            + self._extra[1] * (pred2 < ids)
        )
        size = self._scale * self._slots.take(indices) + hit_weights[0] + hit_weights[1]

        for order, is_hit in zip(self._orders, hits):
            order.learn(ids, is_hit)
        self._uncounted.append(indices)
        self._steps += 1
        if self._is_due(_STEPS_PER_WEIGHING):
            self._credit(hit_weights, size)
        if self._is_due(_STEPS_PER_RECOUNT):
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._share_slots()
        self._predict(indices)
        return start, size

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        Subtracting the higher-order weights reduces this to an order-0 table lookup.
        """
        pred1, pred2 = (order.guess for order in self._orders)
        offset1 = targets - self._base(pred1) - self._extra[1] * (pred2 < pred1)
        offset2 = targets - self._base(pred2) - self._extra[0] * (pred1 <= pred2)
        for offset, weight in zip((offset1, offset2), self._extra):
            targets = targets - np.minimum(offset * (offset > 0), weight)
        if self._slot_owners is None:
            ids = np.arange(
                len(self._slots), dtype=np.min_scalar_type(len(self._slots))
            )
            self._slot_owners = np.repeat(ids, self._slots)
        # Float64 division is precise enough at this magnitude, and much faster than integer division.
        return self._slot_owners.take((targets / self._scale).astype(np.int64)).astype(
            np.int32
        )

    def _is_due(self, period: int) -> bool:
        """Return True every `period` steps, and at powers of two because the model changes fastest early on."""
        return self._steps % period == 0 or self._steps.bit_count() == 1

    def _base(self, ids: np.ndarray) -> np.ndarray:
        return self._scale * self._first_slots.take(ids)

    def _predict(self, latest_ids: np.ndarray) -> None:
        order1, order2 = self._orders
        order1.predict(latest_ids)
        order2.predict(
            (self._last * _PAIR_HASH_MULTIPLIER + latest_ids) & (_PAIR_CONTEXTS - 1)
        )
        self._last = latest_ids
        mixer_context = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        )
        self._situation = mixer_context.astype(np.int64)
        self._extra = [weights.take(self._situation) for weights in self._weights]
        self._scale = (1 << _WEIGHT_BITS) - (
            self._extra[0] + self._extra[1] >> _SLOT_BITS
        )

    def _credit(
        self, hit_weights: tuple[np.ndarray, np.ndarray], size: np.ndarray
    ) -> None:
        self._trials += np.bincount(self._situation, minlength=_MIXER_CONTEXTS)
        for totals, hit_weight in zip(self._credits, hit_weights):
            responsibility = (hit_weight.astype(np.int64) << _WEIGHT_BITS) // size
            totals += np.bincount(
                self._situation, responsibility, _MIXER_CONTEXTS
            ).astype(np.int64)
        self._share_weights()

    def _share_weights(self) -> None:
        """Recompute the mixture weights, giving each of the three orders a weight of at least 1."""
        weights = 1 + self._credits * ((1 << _WEIGHT_BITS) - 3) // (
            self._trials << _WEIGHT_BITS
        )
        self._weights = (weights << _SLOT_BITS).astype(np.int32)

    def _share_slots(self) -> None:
        """Allocate slots in proportion to counts, on top of a uniform floor that shrinks as new ids get rarer."""
        vocab_size = len(self._counts)
        total = self._counts.sum()
        singletons = np.count_nonzero(self._counts == 1) + 1
        min_slots = max(
            1, (singletons << _SLOT_BITS) // ((total + singletons) * vocab_size)
        )
        slots = min_slots + self._counts * (
            (1 << _SLOT_BITS) - min_slots * vocab_size
        ) // max(total, 1)
        self._slots, self._first_slots = slots.astype(np.int32), lengths_to_offsets(
            slots
        ).astype(np.int32)
        self._slot_owners = None


def _lane_layout(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane. The last lane is zero-padded."""
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode any number of ids, each less than `vocab_size`, as one frame."""
    if not 0 < vocab_size <= MAX_VOCABULARY or np.any((ids < 0) | (ids >= vocab_size)):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    num_lanes, steps = _lane_layout(len(ids))
    model = _MixtureModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _WIDEST)
    cursor = np.ones(num_lanes, np.int64)
    digits = np.zeros((steps + 2, num_lanes), np.int64)
    for column in (
        np.pad(ids, (0, num_lanes * steps - len(ids)))
        .reshape(num_lanes, steps)
        .T.astype(np.int32, "C")
    ):
        start, size = model.interval(column)
        unit = width >> _TOTAL_BITS
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _NARROWEST)
        digits[cursor[renorm_lanes], renorm_lanes] = low[renorm_lanes]
        low[renorm_lanes] = 0
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[cursor, np.arange(num_lanes)] = low

    # Digits were allowed to overflow above. Propagate all carries in a single right-to-left pass.
    for row in range(cursor.max(), 0, -1):
        digits[row - 1] += digits[row] >> _DIGIT_BITS
    payload = digits.astype("<u4").T[np.arange(steps + 2) <= cursor[:, None]]
    header = _HEADER.pack(_MAGIC, len(ids), vocab_size, checksum(ids))
    body = header + (cursor + 1).astype("<u2").tobytes() + payload.tobytes()
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(frame: bytes) -> np.ndarray:
    """Decode a frame into uint32 ids, verifying the checksums of both the frame and the decoded ids."""
    body = frame[: -_TRAILER.size]
    trailer = frame[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
        raise CorruptBlockError("the frame does not match its checksum")
    _, num_ids, vocab_size, expected_checksum = _HEADER.unpack_from(body)
    num_lanes, steps = _lane_layout(num_ids)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + lengths.nbytes).astype(
        np.int64
    )

    model = _MixtureModel(vocab_size, num_lanes)
    cursor = lengths_to_offsets(lengths)[:-1] + 1
    code = digits[cursor - 1] << _DIGIT_BITS | digits[cursor]
    width = np.full(num_lanes, _WIDEST)
    columns = np.empty((steps, num_lanes), np.uint32)
    for column in columns:
        unit = width >> _TOTAL_BITS
        column[:] = decoded = model.find((code // unit).astype(np.int32))
        start, size = model.interval(decoded)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _NARROWEST)
        cursor[renorm_lanes] += 1
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[cursor[renorm_lanes]]
        )
        width[renorm_lanes] <<= _DIGIT_BITS

    ids = columns.T.ravel()[:num_ids]
    if checksum(ids) != expected_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
