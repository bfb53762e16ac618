"""Minimal PNG codec over NumPy, used inside vectorised UDFs.

Encoding writes opaque 8-bit RGB (colour type 2) with filter 0 on every row.
Decoding reads 8-bit, non-interlaced PNGs of colour types 0, 2, 3, 4 and 6 with
any of the five row filters and returns RGB; anything else is undecodable.
"""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunk(kind: bytes, data: bytes) -> bytes:
    crc = zlib.crc32(kind + data) & 0xFFFFFFFF
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", crc)


def encode_rgb(rgb: np.ndarray, level: int = 6) -> bytes:
    """PNG bytes of an ``(height, width, 3)`` uint8 array."""
    height, width, _ = rgb.shape
    raw = np.zeros((height, width * 3 + 1), dtype=np.uint8)
    raw[:, 1:] = rgb.reshape(height, width * 3)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level))
        + _chunk(b"IEND", b"")
    )


def _unfilter(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Pixels of ``(height, width, channels)`` filtered lines, for any mix of the five filters.

    A pixel needs its left, upper and upper-left neighbours, so all pixels of one
    anti-diagonal are restored in one step.
    """
    height, width, channels = lines.shape
    out = np.zeros((height + 1, width + 1, channels), dtype=np.int16)  # a zero border above and to the left
    for diagonal in range(height + width - 1):
        r = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        c = diagonal - r
        left, up, corner = out[r + 1, c], out[r, c + 1], out[r, c]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where(
            (to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner)
        )
        guess = np.choose(kinds[r][:, None], [0, left, up, (left + up) >> 1, nearest])
        out[r + 1, c + 1] = (lines[r, c] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def decode_rgb(data: bytes):
    """``(height, width, 3)`` uint8 RGB of PNG bytes, or None when undecodable."""
    try:
        return _decode(bytes(data))
    except (ValueError, struct.error, zlib.error, IndexError, KeyError):
        return None


def _decode(data: bytes):
    if data[:8] != SIGNATURE:
        return None
    pos, idat, header, palette = 8, [], None, None
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        pos += 12 + length
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
    if header is None or not idat:
        return None
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or interlace != 0 or colour not in _CHANNELS or width == 0 or height == 0:
        return None
    bpp = _CHANNELS[colour]
    stride = width * bpp
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    if raw.size < height * (stride + 1):
        return None
    rows = raw[: height * (stride + 1)].reshape(height, stride + 1)
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(height, width, bpp)
    if kinds.max() > 4:
        return None
    pixels = _unfilter(kinds, lines) if kinds.any() else lines
    if colour == 2:
        return pixels
    if colour == 6:
        return pixels[:, :, :3]
    if colour == 3:
        if palette is None:
            return None
        return palette[pixels[:, :, 0]]
    grey = pixels[:, :, :1]
    return np.repeat(grey, 3, axis=2)
