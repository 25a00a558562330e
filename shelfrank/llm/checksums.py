"""Validate the checksums embedded in some credential formats to filter out false positives."""

import hashlib
import string
import zlib
from functools import reduce

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Base58 omits visually ambiguous characters.
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
# Bech32 alphabet and generator coefficients (BIP 173).
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters of a ``prefix_body`` token are the Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    number = _decode_base_n(key, BASE58)
    leading_zeros = len(key) - len(key.lstrip(BASE58[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_checksum(key: str) -> bool:
    """Check that the Bech32 polymod of the expanded prefix and the data equals 1."""
    prefix, _, data = key.lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for value in (
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, data),
    ):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(BECH32_GENERATOR):
            if overflow >> bit & 1:
                remainder ^= term
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
