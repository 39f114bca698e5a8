"""Replace names and phones so that loads and audits find the same in the copy as in the original.

Replacements are permutations that depend on a secret key: equal values stay equal, different ones
stay different, and no table of replacements has to be kept or shuffled. Lengths, spaces, punctuation
and the kind of each character stay, and so does all that the length, blank and prefix rules look at.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ROUNDS = 8
_BLOCK = 128  # a character is replaced by one of its kind in the same block of code points
_LARGE = 1 << 62  # numbers below it are permuted together, in 64 bits


def _kind(char: str) -> str:
    """The Unicode category; punctuation of all sorts is one kind, and so are symbols, marks and the like."""
    category = unicodedata.category(char)
    return category if category[0] in "LN" else category[0]


@cache
def _changes(char: str) -> bool:
    """Whether it is a letter or a digit."""
    return _kind(char)[0] in "LN"


@cache
def _alike(char: str) -> str:
    """All characters that may stand for ``char``, itself included."""
    start = ord(char) // _BLOCK * _BLOCK
    return "".join(c for c in map(chr, range(start, start + _BLOCK)) if _kind(c) == _kind(char))


def _siphash(key: np.ndarray, message: np.ndarray) -> np.ndarray:
    """SipHash-2-4 of each 64-bit message, under the two 64-bit halves of its key."""
    v0, v1, v2, v3 = key[0] ^ 0x736F6D6570736575, key[1] ^ 0x646F72616E646F6D, key[0] ^ 0x6C7967656E657261, key[1] ^ 0x7465646279746573
    turned = lambda v, bits: v << bits | v >> 64 - bits
    for block, steps in ((message, 2), (np.uint64(8 << 56), 2), (None, 4)):
        if block is None:
            v2 = v2 ^ 0xFF
        else:
            v3 = v3 ^ block
        for _ in range(steps):
            v0, v2 = v0 + v1, v2 + v3
            v1, v3 = turned(v1, 13) ^ v0, turned(v3, 16) ^ v2
            v0, v2 = turned(v0, 32) + v3, v2 + v1
            v3, v1 = turned(v3, 21) ^ v0, turned(v1, 17) ^ v2
            v2 = turned(v2, 32)
        if block is not None:
            v0 = v0 ^ block
    return v0 ^ v1 ^ v2 ^ v3


def _half(size: int) -> int:
    """Half the bits of a number below ``size``, rounded up."""
    return (max(size - 1, 1).bit_length() + 1) // 2


def _scramble_all(numbers: np.ndarray, sizes: np.ndarray, halves: np.ndarray, keys: np.ndarray, rounds: range) -> np.ndarray:
    """``_scramble`` for many numbers at once, each with a size below 2^62 and a key of its own."""
    numbers, todo, forward = numbers.copy(), np.arange(len(numbers)), rounds.step > 0
    while len(todo):
        half, key, number = halves[todo], keys[:, todo], numbers[todo]
        mask = (np.uint64(1) << half) - 1
        left, right = number >> half, number & mask
        for r in rounds:
            mixed = _siphash(key, (right if forward else left) | np.uint64(r << 32)) & mask
            left, right = (right, left ^ mixed) if forward else (right ^ mixed, left)
        numbers[todo] = left << half | right
        todo = todo[numbers[todo] >= sizes[todo]]
    return numbers


def _scramble(number: int, size: int, key: bytes, rounds: range) -> int:
    """A keyed permutation of 0..size-1: a Feistel network, repeated until the result is in range.

    Rounds in reverse order give its inverse.
    """
    half = _half(size)
    mask, width = (1 << half) - 1, half // 8 + 1
    forward = rounds.step > 0
    while True:
        left, right = number >> half, number & mask
        for r in rounds:
            known = right if forward else left
            mixed = int.from_bytes(hashlib.shake_256(key + r.to_bytes(1) + known.to_bytes(width)).digest(width)) & mask
            left, right = (right, left ^ mixed) if forward else (right ^ mixed, left)
        number = left << half | right
        if number < size:
            return number


def _others(numbers: list[int], sizes: list[int], keys: list[bytes]) -> list[int]:
    """Keyed permutations of 0..size-1 that leave no number in its place, if there are two or more."""
    forward, back = range(ROUNDS), range(ROUNDS - 1, -1, -1)
    found = [0 if size < _LARGE else _scramble((_scramble(n, size, key, forward) + 1) % size, size, key, back)
             for n, size, key in zip(numbers, sizes, keys)]
    small = [i for i, size in enumerate(sizes) if size < _LARGE]
    column = lambda values: np.array([values[i] for i in small], "uint64")
    size, half = column(sizes), column([_half(s) for s in sizes])
    key = np.frombuffer(b"".join(keys[i][:16] for i in small), "<u8").reshape(-1, 2).T
    place = _scramble_all(column(numbers), size, half, key, forward)
    for i, n in zip(small, _scramble_all((place + 1) % size, size, half, key, back).tolist()):
        found[i] = n
    return found


@lru_cache(maxsize=1 << 12)
def _shape_key(shape: str, secret: bytes) -> bytes:
    """Texts of another shape get a permutation of their own."""
    return hashlib.sha256(secret + shape.encode()).digest()


def _replace(texts: list[str], places: list[list[int]], secret: bytes) -> list[str]:
    """Replace the characters at each text's ``places`` together, as digits of one number."""
    numbers, sizes, shapes = [], [], []
    for text, at in zip(texts, places):
        number, size, shape = 0, 1, list(text)
        for i in at:
            alphabet = _alike(text[i])
            number, size, shape[i] = number * len(alphabet) + alphabet.index(text[i]), size * len(alphabet), alphabet[0]
        numbers.append(number)
        sizes.append(size)
        shapes.append("".join(shape))
    replaced = []
    for text, at, number in zip(texts, places, _others(numbers, sizes, [_shape_key(s, secret) for s in shapes])):
        other = list(text)
        for i in reversed(at):
            alphabet = _alike(text[i])
            number, digit = divmod(number, len(alphabet))
            other[i] = alphabet[digit]
        replaced.append("".join(other))
    return replaced


def mask_words(words: list[str], secret: bytes) -> list[str]:
    """Other words of equal length; their letters and digits change, or all characters if a word has none."""
    places = [[i for i, c in enumerate(word) if _changes(c)] or list(range(len(word))) for word in words]
    return _replace(words, places, secret)


def mask_names(names: list[str], secret: bytes) -> list[str]:
    """Each word, as told apart by spaces, becomes another one."""
    words = list({w for name in names for w in name.split(" ") if w})
    masked = dict(zip(words, mask_words(words, secret))) | {"": ""}
    return [" ".join([masked[w] for w in name.split(" ")]) for name in names]


def mask_phones(phones: list[str], secret: bytes) -> list[str]:
    """Other digits behind an international prefix 00 and the two digits that follow it.

    The replacement depends on the digits alone, so all spellings of a phone stay one phone.
    """
    digits = [re.sub("[^0-9]", "", phone) for phone in phones]
    numbers = list({number for d in digits if len(number := d.removeprefix("00")) > 2})
    keys = [_shape_key(n[:2] + "0" * (len(n) - 2), secret) for n in numbers]
    others = _others([int(n[2:]) for n in numbers], [10 ** (len(n) - 2) for n in numbers], keys)
    masked = {n: f"{n[:2]}{other:0{len(n) - 2}}" for n, other in zip(numbers, others)}
    return [_with_digits(phone, d, masked) for phone, d in zip(phones, digits)]


def _with_digits(phone: str, digits: str, masked: dict[str, str]) -> str:
    """``phone``, whose ``digits`` these are, with the masked ones in their places."""
    number = digits.removeprefix("00")
    if number not in masked:
        return phone
    new = iter(digits[:len(digits) - len(number)] + masked[number])
    return "".join([next(new) if c in "0123456789" else c for c in phone])


def mask_word(word: str, secret: bytes) -> str:
    return mask_words([word], secret)[0]


def mask_name(name: str, secret: bytes) -> str:
    return mask_names([name], secret)[0]


def mask_phone(phone: str, secret: bytes) -> str:
    return mask_phones([phone], secret)[0]


def _masked(mask: Callable[[list[str], bytes], list[str]], secret: bytes) -> Callable[[Column], Column]:
    @F.pandas_udf(StringType())
    def replaced(texts: pd.Series) -> pd.Series:
        different = texts.dropna().unique().tolist()
        return texts.map(dict(zip(different, mask(different, secret))).get, na_action="ignore")
    return replaced


def mask_people(rows: DataFrame, names: list[str], secret: bytes, phone: str = "phone") -> DataFrame:
    """``rows`` with other people's names and phones; the same secret gives the same ones in every table.

    Nulls, blanks and phones without digits stay. So does a word of a character that has no like.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    name, number = _masked(mask_names, secret), _masked(mask_phones, secret)
    return rows.withColumns({**{c: name(F.col(c)) for c in names}, phone: number(F.col(phone))})
