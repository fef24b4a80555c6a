"""Terms of texts: runs of digits, Latin letters and characters beyond ASCII, with A-Z as small letters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import SPACE, Words, hash_spans, text_bytes, word_spans

#: What each byte of a text becomes: capitals become small letters, and bytes that part terms become spaces.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[:48] = FOLDED[58:65] = FOLDED[91:97] = FOLDED[123:128] = np.flatnonzero(SPACE)[-1]


def find_terms(texts: pa.Array) -> Words:
    """All terms of the texts, in order; a null has none."""
    data, offsets = text_bytes(texts)
    data = FOLDED[data]
    starts, ends = word_spans(data, offsets)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))
