"""Validation of the markers (special tokens) that delimit the parts of a training text."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations


def validate_markers(markers: Sequence[str]) -> None:
    """Raise ``ValueError`` if markers are ambiguous, or if one could form across a text/marker boundary."""
    if any(len(marker) < 2 for marker in markers):
        raise ValueError(f"Each marker needs at least two characters: {markers}")
    if {marker[0] for marker in markers} & {
        char for marker in markers for char in marker[1:]
    }:
        raise ValueError(
            f"A character that begins a marker may stand nowhere else in one: {markers}"
        )
    if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
        raise ValueError(f"No marker may equal or begin with another: {markers}")
