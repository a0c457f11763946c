"""Token id caching, so that each distinct piece of text is tokenised only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from billwright.llm.arrays import get_binary_buffers
from billwright.llm.words import TokenizedTexts

# Token ids are packed as binary values of this dtype, which Arrow gathers much faster than lists.
ID_TYPE = np.dtype("<i4")


class PieceCache:
    """Cache of token ids for up to ``capacity`` pieces. ``encode`` is called on cache misses."""

    def __init__(self, encode: Callable[[list], list[bytes]], capacity: int = 400_000):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str | bytes, bytes] = {}

    def ids(self, pieces: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces and each text's offset into them."""
        if len(self._known) > self._capacity:
            # Evict the newest entries, since the earliest pieces tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        vocabulary = pieces.vocabulary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, vocabulary), object, len(vocabulary)
        )
        miss_idx = np.flatnonzero(np.equal(packed_ids, None))
        uncached_pieces = vocabulary[miss_idx].tolist()
        encoded = self._encode(uncached_pieces)
        self._known.update(zip(uncached_pieces, encoded))
        packed_ids[miss_idx] = np.fromiter(encoded, object, len(encoded))
        return expand_piece_ids(pa.array(packed_ids, pa.large_binary()), pieces)


def expand_piece_ids(
    packed_ids: pa.Array, pieces: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the packed ids of each distinct piece into flattened token ids and text offsets."""
    data, offsets = get_binary_buffers(
        packed_ids.cast(pa.large_binary()).take(pieces.codes)
    )
    return data.view(ID_TYPE), offsets[pieces.offsets] // ID_TYPE.itemsize
