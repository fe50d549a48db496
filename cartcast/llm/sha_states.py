"""SHA-256 over many messages at once, with states that can be stored.

The standard library can copy a running hash but not write it down, so a state
could never leave its process. Here a state is eight 32-bit numbers and the
same call resumes it anywhere. Messages are runs of digests as hexadecimal
text: 64 bytes each, exactly one block.
"""

from __future__ import annotations

import numpy as np


def _fraction(number: int, root: int) -> int:
    """The first 32 bits of the fraction of a number's square or cube root."""
    found = 0
    for bit in reversed(range(40)):
        if (found | 1 << bit) ** root <= number << 32 * root:
            found |= 1 << bit
    return found & 0xFFFFFFFF


_PRIMES = [n for n in range(2, 312) if all(n % k for k in range(2, int(n**0.5) + 1))]
_ROUND = np.array([_fraction(p, 3) for p in _PRIMES], np.uint32)
#: The state before the first block.
START = np.array([_fraction(p, 2) for p in _PRIMES[:8]], np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def hex_text(digests: np.ndarray) -> np.ndarray:
    """Digests (last axis: eight numbers) as 64 bytes of text each."""
    raw = np.ascontiguousarray(digests).astype(">u4").view(np.uint8)
    return np.stack([_HEX[raw >> 4], _HEX[raw & 15]], axis=-1).reshape(*digests.shape[:-1], 64)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x >> by) | (x << (32 - by))


def _block(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    w = [np.ascontiguousarray(column) for column in words.T]
    for t in range(16, 64):
        x, y = w[t - 15], w[t - 2]
        w.append(w[t - 16] + w[t - 7] + (_turn(x, 7) ^ _turn(x, 18) ^ (x >> 3)) + (_turn(y, 17) ^ _turn(y, 19) ^ (y >> 10)))
    a, b, c, d, e, f, g, h = (np.ascontiguousarray(column) for column in states.T)
    for k, word in zip(_ROUND, w):
        x = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + k + word
        y = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = x + y, a, b, c, d + x, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def absorb(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The states after one more digest each, both of shape (n, 8)."""
    return _block(states, hex_text(digests).view(">u4").astype(np.uint32))


def finish(states: np.ndarray, absorbed: np.ndarray) -> np.ndarray:
    """Digests of messages that hold ``absorbed`` digests each."""
    end = np.zeros((len(states), 16), np.uint32)
    end[:, 0], end[:, 15] = 1 << 31, absorbed.astype(np.uint32) * 512
    return _block(states, end)
