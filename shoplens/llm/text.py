"""Words of raw text, as bytes.

Texts are handled as UTF-8 bytes: every byte of a non-ASCII character is
0x80 or more, so a 256-entry table folds case and separators in one pass and
``bytes.split`` cuts the words, with no regular expression per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOLD = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_ALNUM = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)}
# A-Z lower-cased; all ASCII but letters and digits separates words.
ALNUM_TABLE = bytes(_FOLD.get(c, c) if _FOLD.get(c, c) in _ALNUM else 32 for c in range(256))
# A-Z lower-cased; only ASCII white space separates words (bytes.split's own rule).
SPACED_TABLE = bytes(_FOLD.get(c, c) for c in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and all non-ASCII characters; null has none."""
    return text.translate(ALNUM_TABLE).split() if text else []


def all_alnum_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of :func:`alnum_words` of many texts in one array, and how many of them each text has."""
    bodies = [t or b"" for t in texts.to_pylist()]
    folded = b" ".join([b"", *bodies, b""]).translate(ALNUM_TABLE)
    inside = np.frombuffer(folded, np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded.translate(None, b" "))])
    return words, np.diff(np.searchsorted(starts, np.cumsum([len(b) + 1 for b in bodies])), prepend=0)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space; null has none."""
    return text.translate(SPACED_TABLE).split() if text else []


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, the text as UTF-8 bytes (``body``)."""
    return docs.select("doc_id", *more, F.col("text").cast("binary").alias("body"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to ``rows``, which bounds what a task builds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
