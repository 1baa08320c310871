"""Load the rank files of public byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Limit the file size because vocabularies are broadcast. The largest public ones are about 4 MB.
MAX_FILE_BYTES = 64 << 20


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read a token-to-id mapping from a file of `<base64 token> <rank>` lines. Only the driver needs the file.

    Defaults to the multilingual vocabulary in the directory set by the TOKENIZER_DIR environment variable.
    """
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a rank file, or set TOKENIZER_DIR to the folder of the vocabularies"
        )
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot spell every text"
        )
    return ranks
