"""Words and batches shared by the text operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8: bytes split at exactly the ASCII white space."""
    return text.encode("utf-8", "replace").split()


def window_ids(words: list, width: int) -> np.ndarray:
    """One number per window of ``width`` words; equal exactly where the windows are equal."""
    if len(words) < width:
        return np.empty(0, dtype=np.int64)
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
    n = len(words) - width + 1
    keys, size = ids[:n], len(index)
    for k in range(1, width):
        if size * len(index) >= 2**62:
            distinct, keys = np.unique(keys, return_inverse=True)
            size = len(distinct)
        keys = keys * len(index) + ids[k:k + n]
        size *= len(index)
    return keys


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup a partition sorted by ``key`` so that no group spans two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] == keys[-1] and keys[0] == keys[-1]:
            held.append(frame)
            continue
        start = int(np.searchsorted(keys == keys[-1], True)) if keys[0] != keys[-1] else 0
        held.append(frame.iloc[:start])
        if start or held[:-1]:
            ready = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            if len(ready):
                yield ready
        held = [frame.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)
