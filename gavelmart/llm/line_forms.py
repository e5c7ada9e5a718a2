"""Line normalization: lowercase runs of letters, marks and digits, separated by single spaces.

Text is normalized as UTF-8 bytes, and only non-ASCII characters are decoded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gavelmart.llm import batches
from gavelmart.llm.expressions import null_to_empty

_SLICE_BYTES = 2**18
_FOLDED_BYTES = bytes(
    byte if byte > 127 or byte == ord("\n") or chr(byte).isalnum() else ord(" ")
    for byte in range(256)
).lower()


def normalize_lines(text: Column) -> Column:
    """Return an array with the normalized `content` and `length` of each line in `text`."""

    @arrow_udf("array<struct<content: string, length: int>>")
    def normalize_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            yield from map(_normalize_batch, batches.iter_slices(texts, _SLICE_BYTES))

    return normalize_udf(null_to_empty(text).cast("binary"))


def _normalize_batch(texts: pa.Array) -> pa.Array:
    raw_texts = texts.to_numpy(zero_copy_only=False)
    utf8_bytes = np.frombuffer(
        bytearray(b"\n").join([*raw_texts, b""]).translate(_FOLDED_BYTES), np.uint8
    )
    if not (_is_utf8(texts) and _try_fold_in_place(utf8_bytes)):
        utf8_bytes = _fold_and_reencode(utf8_bytes)
    keep_mask = utf8_bytes != ord(" ")
    keep_mask[1:] |= utf8_bytes[:-1] > ord(" ")
    utf8_bytes = utf8_bytes[keep_mask]
    offsets = np.append(0, np.flatnonzero(utf8_bytes == ord("\n")) + 1).astype(np.int32)
    untrimmed_lines = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, utf8_bytes))
    )
    lines = pc.ascii_rtrim_whitespace(untrimmed_lines)
    list_offsets = batches.lengths_to_offsets(
        [text.count(b"\n") + 1 for text in raw_texts]
    )
    line_structs = batches.records(content=lines, length=pc.utf8_length(lines))
    return pa.ListArray.from_arrays(list_offsets, line_structs)


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _try_fold_in_place(utf8_bytes: np.ndarray) -> bool:
    """Fold non-ASCII characters in place, or return False if lowercasing changes a byte length."""
    is_non_ascii = utf8_bytes > 127
    if not is_non_ascii.any():
        return True
    code_points = _decode_utf8(utf8_bytes[is_non_ascii])
    folded = batches.fold_code_points(code_points)
    byte_lengths = _utf8_byte_lengths(code_points)
    is_space = folded == ord(" ")
    if not (is_space | (_utf8_byte_lengths(folded) == byte_lengths)).all():
        return False
    utf8_bytes[is_non_ascii] = _encode_utf8(
        np.repeat(folded, np.where(is_space, byte_lengths, 1))
    )
    return True


def _fold_and_reencode(utf8_bytes: np.ndarray) -> np.ndarray:
    code_points = _decode_utf8(utf8_bytes)
    return _encode_utf8(
        np.where(code_points > 127, batches.fold_code_points(code_points), code_points)
    )


def _utf8_byte_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return (
        np.uint8(1)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )


def _decode_utf8(utf8_bytes: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        utf8_bytes.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
    )


def _encode_utf8(code_points: np.ndarray) -> np.ndarray:
    return np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
