"""Password-protected spreadsheets, and importing folders of spreadsheets; all content is made up by the tests."""

import base64
import hashlib
import os
import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statemint.plans import workbooks
from statemint.sources import protected

AT = datetime(2025, 5, 1)
FIRST, SECOND, LOCKED = "/data/workbooks/layout_a/", "/data/workbooks/layout_b/", "/data/protected/layout_a/"


def compound_file(streams: dict[str, bytes]) -> bytes:
    """A compound file whose streams all lie in ordinary sectors."""
    end, free = 0xFFFFFFFE, 0xFFFFFFFF
    links, body = [0xFFFFFFFD, end], b""
    entry = lambda name, kind, start, size: ((name + "\0").encode("utf-16-le").ljust(64, b"\0") + struct.pack(
        "<HBB3I", 2 * len(name) + 2, kind, 1, free, free, free) + bytes(36) + struct.pack("<IQ", start, size))
    directory = entry("Root Entry", 5, end, 0)
    for name, data in streams.items():
        start, count = len(links), -(-len(data) // 512)
        directory += entry(name, 2, start, len(data))
        links += [*range(start + 1, start + count), end]
        body += data.ljust(count * 512, b"\0")
    header = protected.COMPOUND_FILE + bytes(16) + struct.pack("<5H6x3I4x5I", 62, 3, 0xFFFE, 9, 6, 0, 1, 1, 0, end, 0, end, 0)
    header += struct.pack("<109I", 0, *[free] * 108)
    return header + struct.pack("<128I", *links, *[free] * (128 - len(links))) + directory.ljust(512, b"\0") + body


def protect(spark, content: bytes, password: str, hash_name: str = "SHA512", key_bytes: int = 32) -> bytes:
    """Encrypt a file the way office programs do."""
    digest = getattr(hashlib, hash_name.lower())
    salt, package_salt, package_key, question = b"s" * 16, b"p" * 16, bytes(range(key_bytes)), b"q" * 16

    def aes(data, key, iv):
        data = data.ljust(-(-len(data) // 16) * 16, b"\0")
        row = spark.range(1).select(F.aes_encrypt(F.lit(data), F.lit(key), F.lit("CBC"), F.lit("PKCS"), F.lit(iv))).first()
        return bytes(row[0])[16:-16]

    spun = digest(salt + password.encode("utf-16-le")).digest()
    for i in range(50):
        spun = digest(struct.pack("<I", i) + spun).digest()
    sealed = lambda purpose, data: base64.b64encode(
        aes(data, digest(spun + purpose).digest()[:key_bytes].ljust(key_bytes, b"\x36"), salt)).decode()
    common = (f'saltSize="16" blockSize="16" keyBits="{key_bytes * 8}" hashSize="{digest().digest_size}" '
              f'cipherAlgorithm="AES" cipherChaining="ChainingModeCBC" hashAlgorithm="{hash_name}"')
    space = "http://schemas.microsoft.com/office/2006"
    info = (f'<encryption xmlns="{space}/encryption" xmlns:p="{space}/keyEncryptor/password">'
            f'<keyData {common} saltValue="{base64.b64encode(package_salt).decode()}"/><keyEncryptors><keyEncryptor>'
            f'<p:encryptedKey spinCount="50" {common} saltValue="{base64.b64encode(salt).decode()}" '
            f'encryptedVerifierHashInput="{sealed(protected.QUESTION_KEY, question)}" '
            f'encryptedVerifierHashValue="{sealed(protected.ANSWER_KEY, digest(question).digest())}" '
            f'encryptedKeyValue="{sealed(protected.PACKAGE_KEY, package_key)}"/></keyEncryptor></keyEncryptors></encryption>')
    parts = [aes(content[at:at + 4096], package_key, digest(package_salt + struct.pack("<I", i)).digest()[:16])
             for i, at in enumerate(range(0, len(content), 4096))]
    return compound_file({"EncryptionInfo": struct.pack("<HHI", 4, 4, 64) + info.encode(),
                          "EncryptedPackage": struct.pack("<Q", len(content)) + b"".join(parts)})


def test_unlocked_content_is_exact(spark):
    long, short = bytes(i * i % 251 for i in range(9001)), b"PK short"
    files = {"long": protect(spark, long, "Päss 1"), "short": protect(spark, short, "Päss 1", "SHA1", 16),
             "even": protect(spark, long[:8192], "Päss 1", "SHA256", 24), "other": protect(spark, short, "päss 1"),
             "plain": b"PK never locked", "none": None, "empty": b""}
    files |= {"cut": files["long"][:5000], "stub": files["long"][:20]}
    table = spark.createDataFrame([(k, v and bytearray(v)) for k, v in files.items()], "path string, content binary")
    found = {r.path: r for r in protected.unlocked_workbooks(table, "Päss 1").collect()}
    opened = {k: r.content and bytes(r.content) for k, r in found.items() if r.error is None}
    assert opened["long"] == long and opened["short"] == short and opened["even"] == long[:8192]
    assert opened["plain"] == b"PK never locked" and not opened["none"] and not opened["empty"]
    assert {k for k, r in found.items() if r.error} == {"other", "cut", "stub"}
    assert all(found[k].content is None for k in ("other", "cut", "stub"))


def test_files_of_an_office_program_open(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "protected_workbooks.parquet"))
    locked = table.where(F.startswith("content", F.lit(protected.COMPOUND_FILE))).select("path")
    found = protected.unlocked_workbooks(table, workbooks.DEFAULT_PASSWORD).join(locked, "path").collect()
    opened = [r for r in found if r.error is None]
    assert len(opened) > len(found) / 2 and all(bytes(r.content[:2]) == b"PK" for r in opened)
