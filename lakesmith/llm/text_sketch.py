"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash below a fixed threshold, so its size follows the
text's and two sketches estimate how much of a short text lies inside a long
one.  It also holds the text's smallest hashes, which keeps the sketches of
short texts meaningful: a text with few shingles is held whole.  Sketches
merge: the union of two, thinned by the same rule, is the sketch of both texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.llm.shared import RollingHash, distinct

#: Bytes per shingle.
WIDTH = 20
#: One hash in so many is below the threshold: about ten of a text of 100 characters.
SCALE = 8
#: Smallest hashes that are held in any case.
LEAST = 32

_THRESHOLD = np.uint32(2 ** 32 // SCALE)


def thinned(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 32-bit hashes: sorted, below the threshold or among the smallest."""
    kept = distinct(hashes)
    return kept[:max(LEAST, int(np.searchsorted(kept, _THRESHOLD)))]


def sketch(text: str | None, rolling: RollingHash) -> np.ndarray:
    """The sketch of a whole text; empty for a null or empty one."""
    hashes = (rolling.windows(text.encode() if text else b"") >> np.uint64(32)).astype(np.uint32)
    low = thinned(hashes[hashes < 4 * _THRESHOLD])
    return low if len(low) >= LEAST else thinned(hashes)


def encoded(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u4").tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u4").astype(np.uint32)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts together."""
    return thinned(np.concatenate([a, b]))


def _bound(a: np.ndarray) -> int:
    """Up to this hash a sketch holds all of its text's."""
    return 2 ** 32 if len(a) < LEAST else max(int(a[-1]), int(_THRESHOLD) - 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has too.

    Two empty texts are alike (1); an empty text and another are not (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    bound = min(_bound(a), _bound(b))
    a, b = a[a <= bound], b[b <= bound]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def fingerprint(text: Column) -> Column:
    """The sketch of a text column, as a string; equal texts have equal ones."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        rolling = RollingHash(WIDTH)
        return pd.Series([encoded(sketch(t, rolling)) for t in texts], dtype=object)
    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated containment of the texts behind two fingerprint columns, from 0 to 1."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([containment(decoded(x), decoded(y)) for x, y in zip(left, right)], dtype=float)
    return of(a, b)
