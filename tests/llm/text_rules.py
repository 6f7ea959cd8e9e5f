"""The word rules stated in plain Python, for comparison with the library."""

from __future__ import annotations

import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
