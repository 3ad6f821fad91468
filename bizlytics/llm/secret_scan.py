"""Find credentials in text by fixed patterns and by how badly their characters compress.

Patterns catch assignments (``password=...``), access keys and long hexadecimal strings. Beyond
them, every long string that follows a sensitive word is measured: Zstandard, primed with common
identifiers and with the text around the string, compresses it on its own. Names and words shrink
to a few bytes, while a random credential costs nearly as much as any random string of its alphabet.
Strings over that limit are reported too, as kind ``novel``.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from bizlytics.llm.texts import id_and_text, slices

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that make an assignment possible; texts without one skip the slower pattern.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words after which a random-looking string is probably a credential.
SENSITIVE_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "access_key", "private_key",
                   "credential", "authorization", "bearer", "auth_", "client_id", "signature", "session_id")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.A | re.I)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Identifiers common in source code and configuration, which prime the compressor.
IDENTIFIERS = """access_key access_token account_id address algorithm api_key api_version application_id argument
authorization base64 bearer boolean bucket_name certificate class client_id client_secret configuration connection
const content_type credentials customer_id database default description development document email encoding endpoint
environment example exception export expires_at false filename function hostname identifier import instance integer
localhost message metadata method namespace null number object organization parameter password permission placeholder
private_key production project_id property protected public_key refresh_token region_name repository request resource
response return secret_key self sequence server service session_id signature static string subscription template
timestamp token_type transaction true undefined update username user_id value variable version abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx http://www. https://www. .example.com"""


def added_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that the candidate adds to what stands around it."""
    primed = zstandard.ZstdCompressionDict(around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


#: Longest random string that is made and compressed for comparison.
MEASURED_LENGTH = 2048


@lru_cache(maxsize=10_000)
def random_bytes(length: int, letters: int) -> float:
    """Compressed bytes of a random string from an alphabet of so many letters, at most its length.

    They grow in proportion to the length, so those of very long strings follow from a shorter one's.
    """
    if length > MEASURED_LENGTH:
        return random_bytes(MEASURED_LENGTH, letters) * length / MEASURED_LENGTH
    rng = random.Random(length)
    sizes = [added_bytes("".join(chr(48 + rng.randrange(letters)) for _ in range(length)), " ") for _ in range(5)]
    return min(length, sum(sizes) / len(sizes))


def alphabet_size(candidate: str) -> int:
    """How many characters the candidate was drawn from: of letters, those up to F or all of that case, and all digits."""
    used = set(candidate)
    classes = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
    return sum(len(c) for c in classes if used & set(c)) + len(used - set("".join(classes)))


def novelty(candidate: str, around: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that the candidate adds to its surroundings, as a share of what a random string
    of its length and alphabet would add.

    Words run together have hardly any digits and compress about as well as random letters do, so a
    string with few digits is compared with its plain length.
    """
    digits = sum(c.isdigit() for c in candidate)
    usual = random_bytes(len(candidate), alphabet_size(candidate)) if 20 * digits >= len(candidate) else len(candidate)
    return added_bytes(candidate, identifiers + " " + around) / max(1, usual)


def context_of(text: str, start: int, end: int, around: int) -> str:
    """The text on either side of a candidate, with other copies of it blanked out: a credential that is
    written twice is still one."""
    candidate, blank = text[start:end], " " * (end - start)
    before = text[max(0, start - around - len(blank)):start].replace(candidate, blank)
    after = text[end:end + around + len(blank)].replace(candidate, blank)
    return before[-around:] + after[:around]


def _united(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the spans, overlapping ones united, in order."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda x: x[1:]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_secrets(text: str | None, reach: int = 64, around: int = 1_000, min_novelty: float = 0.9) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of a text in code points, by start, then kind.

    ``reach`` is how far behind a sensitive word a candidate may start (on the same line, before the next such word),
    ``around`` how much text on either side primes the compressor.
    """
    if not text:
        return []
    low = text.lower()
    found = []
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if any(w in low for w in SENSITIVE_WORDS):
        starts, ends = _united(found)
        words = [m.span() for m in SENSITIVE.finditer(text)]
        # A word's candidates end where the next word starts, so no part of the text is looked at twice.
        for (_, at), (limit, _) in zip(words, [*words[1:], (len(text), 0)], strict=True):
            line_end = text.find("\n", at, at + reach)
            stop = at + reach if line_end < 0 else line_end
            for m in CANDIDATE.finditer(text, at, limit):
                if m.start() >= stop:
                    break
                before = bisect_left(starts, m.end()) - 1  # the last pattern's span that starts before the candidate ends
                if (before < 0 or ends[before] <= m.start()) and novelty(m[0], context_of(text, m.start(), m.end(), around)) >= min_novelty:
                    found.append(("novel", m.start(), m.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the secrets in its whole text.

    Columns: doc_id, the number of spans per pattern, a digest of the patterns' spans, and all
    spans as ``kind:start:end``. Null and empty texts have none. Repeated rows give repeated rows. The time grows in
    proportion to a text's length, however many sensitive words or credentials it has. Strings that no
    pattern catches are only reported from 16 characters on and right behind a sensitive word.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans")}
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                base = [x for x in spans if x[0] != "novel"]
                for kind in KINDS:
                    out[f"n_{kind}"].append(sum(x[0] == kind for x in spans))
                out["base_sha256"].append(hashlib.sha256(_written(base).encode()).hexdigest())
                out["spans"].append(_written(spans))
            n_novel = out.pop("n_novel")
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out, "n_novel": n_novel})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long")


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every found span replaced; overlapping spans become one mask."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return text if not out else "".join(out) + text[at:]


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The same rows and columns with secrets masked. ``length_col``, if given, follows the text.

    Null and empty texts stay as they are.
    """
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            clean = [mask_secrets(t) for t in texts]
            names = batch.schema.names
            columns = list(batch.columns)
            columns[names.index(text_col)] = pa.array(clean, columns[names.index(text_col)].type)
            if length_col in names:
                k = names.index(length_col)
                lengths = [old if a is b or a == b else len(b)
                           for a, b, old in zip(texts, clean, columns[k].to_pylist(), strict=True)]
                columns[k] = pa.array(lengths, columns[k].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(mask, docs.schema)
