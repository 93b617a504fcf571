"""Password-protected spreadsheets, decrypted in memory.

An office document with agile encryption (ECMA-376) is a compound file of two
streams: ``EncryptionInfo`` holds the parameters, ``EncryptedPackage`` the
spreadsheet in segments of 4,096 bytes.  Tasks read both and derive the keys;
Spark's own AES functions decrypt.  The password travels in the task closure,
and keys and decrypted files only pass from one step of a task to the next.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.session import ship_by_value

COMPOUND_FILE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
SEGMENT = 4096
BLOCK = 16

# What each key is for, as the standard numbers it.
QUESTION_KEY = bytes.fromhex("fea7d2763b4b9e79")
ANSWER_KEY = bytes.fromhex("d7aa0f6d3061344e")
PACKAGE_KEY = bytes.fromhex("146e0be7abacd0d6")

_PASSWORD = "{http://schemas.microsoft.com/office/2006/keyEncryptor/password}encryptedKey"
_KEY_DATA = "{http://schemas.microsoft.com/office/2006/encryption}keyData"

_SEALED = pa.struct([("key", pa.binary()), ("data", pa.binary())])
_LOCKED = pa.schema([
    ("path", pa.string()), ("content", pa.binary()), ("error", pa.string()), ("iv", pa.binary()),
    ("hash_bits", pa.int32()), ("question", _SEALED), ("answer", _SEALED), ("package_key", _SEALED),
    ("size", pa.int32()), ("segments", pa.list_(pa.struct([("iv", pa.binary()), ("data", pa.binary())])))])
LOCKED_SCHEMA = ("path string, content binary, error string, iv binary, hash_bits int, "
                 "question struct<key: binary, data: binary>, answer struct<key: binary, data: binary>, "
                 "package_key struct<key: binary, data: binary>, size int, "
                 "segments array<struct<iv: binary, data: binary>>")


def compound_streams(data: bytes) -> dict[str, bytes]:
    """The streams of a compound file by name; fails if one is cut off."""
    sector, small = (1 << shift for shift in struct.unpack_from("<HH", data, 30))
    directory, = struct.unpack_from("<I", data, 48)
    least, first_small = struct.unpack_from("<II", data, 56)
    more_tables, = struct.unpack_from("<I", data, 68)

    def numbers(n: int) -> tuple[int, ...]:
        return struct.unpack_from(f"<{sector // 4}I", data, (n + 1) * sector)

    tables = list(struct.unpack_from("<109I", data, 76))
    while more_tables < 0xFFFFFFFA and len(tables) * sector <= len(data) + 109 * sector:
        *further, more_tables = numbers(more_tables)
        tables += further
    following = [n for table in tables if table < 0xFFFFFFFA for n in numbers(table)]

    def chain(start: int, source: bytes, unit: int, skip: int, links) -> bytes:
        parts = []
        while start < 0xFFFFFFFA:
            if len(parts) > len(links):
                raise ValueError("sectors of the file form a circle")
            parts.append(source[(start + skip) * unit:(start + skip + 1) * unit])
            start = links[start]
        return b"".join(parts)

    entries = chain(directory, data, sector, 1, following)
    small_links = chain(first_small, data, sector, 1, following)
    small_links = struct.unpack(f"<{len(small_links) // 4}I", small_links)
    found, small_data = {}, b""
    for at in range(0, len(entries), 128):
        length, kind = struct.unpack_from("<HB", entries, at + 64)
        start, size = struct.unpack_from("<IQ", entries, at + 116)
        name = entries[at:at + max(length - 2, 0)].decode("utf-16-le")
        if kind == 5:  # the root, which comes first and holds the small streams
            small_data = chain(start, data, sector, 1, following)
        elif kind == 2:
            stream = (chain(start, small_data, small, 0, small_links) if size < least
                      else chain(start, data, sector, 1, following))
            if len(stream) < size:
                raise ValueError(f"{name} is cut off")
            found[name] = stream[:size]
    return found


def locked_workbook(content: bytes, password: str) -> dict:
    """What it takes to decrypt a file: keys from the password, and the data they are for."""
    streams = compound_streams(content)
    info = ET.fromstring(streams["EncryptionInfo"][8:])
    lock, package = next(info.iter(_PASSWORD)), next(info.iter(_KEY_DATA))
    for part in (lock, package):
        if (part.get("cipherAlgorithm"), part.get("cipherChaining")) != ("AES", "ChainingModeCBC"):
            raise ValueError(f"encryption {part.get('cipherAlgorithm')} {part.get('cipherChaining')} is not supported")
    part = lambda name: base64.b64decode(lock.get(name))
    digest = getattr(hashlib, lock.get("hashAlgorithm").replace("-", "").lower())
    spun = digest(part("saltValue") + password.encode("utf-16-le")).digest()
    for i in range(int(lock.get("spinCount"))):
        spun = digest(i.to_bytes(4, "little") + spun).digest()
    fit = lambda value, size: value[:size].ljust(size, b"\x36")
    sealed = lambda purpose, name: {"key": fit(digest(spun + purpose).digest(), int(lock.get("keyBits")) // 8),
                                    "data": part(name)}
    body = streams["EncryptedPackage"]
    size, body = int.from_bytes(body[:8], "little"), body[8:]
    if len(body) < size or len(body) % BLOCK or not size:
        raise ValueError("EncryptedPackage is cut off")
    salt = base64.b64decode(package.get("saltValue"))
    segment_digest = getattr(hashlib, package.get("hashAlgorithm").replace("-", "").lower())
    return {"iv": fit(part("saltValue"), BLOCK), "hash_bits": digest().digest_size * 8,
            "question": sealed(QUESTION_KEY, "encryptedVerifierHashInput"),
            "answer": sealed(ANSWER_KEY, "encryptedVerifierHashValue"),
            "package_key": sealed(PACKAGE_KEY, "encryptedKeyValue"), "size": size,
            "segments": [{"iv": fit(segment_digest(salt + i.to_bytes(4, "little")).digest(), BLOCK),
                          "data": body[at:at + SEGMENT]} for i, at in enumerate(range(0, len(body), SEGMENT))]}


def _decrypted(data: Column, key: Column, iv: Column) -> Column:
    """AES in CBC mode without padding; null if it fails.

    Spark expects a padding block at the end, so one is encrypted to follow the data.
    """
    mode, padding = F.lit("CBC"), F.lit("PKCS")
    end = F.substring(F.aes_encrypt(F.lit(b""), key, mode, padding, F.substring(data, -BLOCK, BLOCK)), BLOCK + 1, BLOCK)
    return F.try_aes_decrypt(F.concat(iv, data, end), key, mode, padding)


def unlocked_workbooks(files: DataFrame, password: str) -> DataFrame:
    """``path, content, error`` of ``files(path, content)`` with protected content decrypted.

    Content that isn't protected stays as it is.  A file that the password doesn't
    open, or that is cut off, has null content and an ``error``.
    """
    ship_by_value(__name__)

    def lock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                row = {"path": path, "content": content}
                if content and content.startswith(COMPOUND_FILE):
                    try:
                        row = {"path": path, **locked_workbook(content, password)}
                    except Exception as e:  # one unreadable file must not stop the run
                        row = {"path": path, "error": f"{path}: {type(e).__name__}: {e}"}
                yield pa.RecordBatch.from_pylist([row], _LOCKED)

    locked = files.select("path", "content").mapInArrow(lock, LOCKED_SCHEMA)
    opened = lambda name: _decrypted(F.col(name)["data"], F.col(name)["key"], F.col("iv"))
    digest = F.when(F.col("hash_bits") == 160, F.sha1(opened("question"))).otherwise(
        F.call_function("sha2", opened("question"), F.col("hash_bits")))
    fits = F.startswith(F.lower(F.hex(opened("answer"))), digest)
    key = F.substring(opened("package_key"), 1, F.octet_length(F.col("package_key")["key"]))
    pieces = F.transform("segments", lambda s: F.hex(_decrypted(s["data"], key, s["iv"])))
    package = F.substring(F.unhex(F.array_join(pieces, "")), F.lit(1), F.col("size"))
    is_locked = F.col("iv").isNotNull()
    refused = is_locked & ~F.coalesce(fits, F.lit(False))
    return locked.select(
        "path", F.when(is_locked & ~refused, package).otherwise(F.col("content")).alias("content"),
        F.when(refused, F.concat("path", F.lit(": the password does not open this file"))).otherwise(F.col("error")).alias("error"))
