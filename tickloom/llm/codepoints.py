"""Decode text into Unicode code point arrays and build lookup tables indexed by code point."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import ragged
from tickloom.llm.words import END

N_CODE_POINTS = sys.maxunicode + 1
# The terminator byte of each packed text decodes to a surrogate, which never occurs in valid text.
END_CODE_POINT = ord(END.decode(errors="surrogateescape"))


def decode(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of packed texts and the byte offset of each code point."""
    code_points = np.array([data.decode(errors="surrogateescape")]).view(np.uint32)
    return code_points, np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


def property_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating an Arrow string predicate on every code point."""
    return predicate(_all_characters()).to_numpy(zero_copy_only=False)


def lower_case_table() -> np.ndarray:
    lowered = pc.utf8_lower(_all_characters())
    n_bytes = pc.sum(pc.binary_length(lowered)).as_py()
    return decode(lowered.buffers()[2][:n_bytes].to_pybytes())[0]


def _all_characters() -> pa.Array:
    code_points = np.arange(N_CODE_POINTS, dtype="<u4")
    data = code_points.tobytes().decode("utf-32-le", errors="replace").encode()
    return ragged.to_binary_array(data, np.append(decode(data)[1], len(data))).cast(
        pa.large_string()
    )
