"""Words of whole Arrow text columns as strings, cut at freely chosen characters.

A table of 256 bytes says what every byte of the UTF-8 text becomes; bytes that become
a space separate words. Texts are handled as one byte buffer, so no Python code runs per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vinsift.llm import tokens

SPACE = 32


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A table that turns ``separators`` into spaces and, with ``lower``, A-Z into a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = SPACE
    return table


class Words(NamedTuple):
    """``names[numbers[i]]`` is word i; text t owns words ``first[t]:first[t + 1]``; ``starts`` are byte positions."""

    names: pa.Array
    numbers: np.ndarray
    first: np.ndarray
    starts: np.ndarray


def split(column: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """The words of each text in order, each distinct word named once; a null counts as empty.

    With ``kinds``, a number for each byte, words are also cut between kinds 1 and 2.
    """
    raw, edges = tokens.text_bytes(column)
    text = table[raw]
    solid = text != SPACE
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if kinds is not None:
        kind = kinds[raw]
        begins[1:] |= kind[1:] + kind[:-1] == 3
    inner = edges[:-1][edges[:-1] < len(raw)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    # Byte positions of the words once the spaces between them are gone.
    place = np.append(np.cumsum(solid, dtype=np.int64)[starts] - 1, np.count_nonzero(solid))
    words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(place), pa.py_buffer(text[solid])]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, edges), starts)
