"""Content-chosen anchors that deal repeated passages to the same place.

For a passage length, every window of that many units (words or bytes) picks
one anchor inside itself: the ``k``-gram of smallest hash, leftmost if equal.
Equal windows pick equal anchors at equal places, wherever they stand, so two
copies of a passage can only meet under a common anchor.  Neighbouring windows
mostly share their anchor, which leaves few rows: about two for every
``length - k + 2`` units.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shoplane.llm.text_arrays import mix, sliding_argmin


class Anchors(NamedTuple):
    """Runs of neighbouring windows with one anchor; all arrays have one entry for each run."""

    document: np.ndarray  # index within the slice
    first: np.ndarray  # unit at which the first window starts
    last: np.ndarray  # unit at which the last window starts
    at: np.ndarray  # unit at which the anchor starts
    start: np.ndarray  # unit at which the run's document starts


def find_anchors(grams: np.ndarray, offsets: np.ndarray, length: int, k: int) -> Anchors:
    """Anchors of all windows of ``length`` units that lie within one document.

    ``grams`` holds the hash of the ``k`` units from each position on and
    ``offsets`` the documents' first units.
    """
    picked = sliding_argmin(grams, length - k + 1)
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    document = np.repeat(np.arange(len(room)), room)
    start = np.arange(len(document)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
    at = picked[start]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (document[1:] != document[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1 if len(begin) else begin
    return Anchors(document[begin], start[begin], start[end], at[begin], offsets[:-1][document[begin]])


def context_hash(content: np.ndarray, anchors: Anchors) -> np.ndarray:
    """Combine the hash of all units under a run's windows with the run's length and its anchor's place."""
    shape = (anchors.last - anchors.first).astype(np.uint64) << np.uint64(32) | (anchors.at - anchors.first).astype(np.uint64)
    return mix(content ^ mix(shape + np.uint64(1)))
