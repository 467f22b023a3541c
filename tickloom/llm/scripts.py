"""Lookup tables that map code points to Unicode scripts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow.compute as pc

from tickloom.llm import codepoints

# The main Unicode ranges (inclusive) of each script. Japanese uses both kana and Han.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "odia": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@cache
def letter_table() -> np.ndarray:
    return codepoints.property_table(pc.utf8_is_alpha)


@cache
def script_table() -> np.ndarray:
    """Map letters and combining marks to script ids, and all other code points to ``NO_SCRIPT``."""
    scripts = np.full(codepoints.N_CODE_POINTS, OTHER_SCRIPT, dtype=np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    is_mark = codepoints.property_table(
        lambda chars: pc.match_substring_regex(chars, r"\pM")
    )
    scripts[~(letter_table() | is_mark)] = NO_SCRIPT
    return scripts
