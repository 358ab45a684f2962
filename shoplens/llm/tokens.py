"""The byte-level BPE tokenizer, sent to the tasks.

Its files are read where the job starts and broadcast (under 3 MB), so
executors need no copy of them. The end-of-text mark written out in a text
gives the id of that mark, as the published tokenizer has it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

NAME = "byte_bpe_50k"
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary splits text before merging, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 100_000


def share_tokenizer(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """Broadcast the rank file and the tokenizer file of ``folder`` (by default the one TOKENIZER_DIR names)."""
    files = []
    for ending in ("tiktoken", "json"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{NAME}.{ending}"), "rb") as file:
            files.append(file.read())
    return spark.sparkContext.broadcast(tuple(files))


@lru_cache(maxsize=2)
def encoder(files: tuple[bytes, bytes]) -> Callable[[str], list[int]]:
    """The function from a text to its ids; one per Python worker.

    Both libraries give the same ids. The one by ranks takes a third of the time, but fails on about a million
    white-space characters in a row, so texts with long blanks go to the other.
    """
    lines = (line.split() for line in files[0].splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    quick = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    steady = Tokenizer.from_buffer(files[1])

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and any(len(blank) >= LONG_BLANK for blank in re.findall(r"\s+", text)):
            return steady.encode(text, add_special_tokens=False).ids
        return quick.encode(text, allowed_special="all")

    return encode
