"""Recursively decode nested text encodings and map decoded spans back to the original text."""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Span = tuple[int, int]

_URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
# Backslash escapes, character references, and invisible or full-width characters. Decoded bytes
# are stored as Latin-1, so the last line matches the UTF-8 byte sequences of such characters.
_UNICODE_ESCAPE = (
    r"""\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|["'/\\])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|percnt|plus|quot|sol);"
    "|[\\x00\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
    "|\xe2\x80[\x8b-\x8d]|\xef[\xbc\xbd][\x80-\xbf]"
)
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_RUN = re.compile(
    rf"{_BASE64_CHAR}{{16,}}+(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}++)*+={{0,2}}"
)
# Unlike a long word, base64 has uppercase letters or digits after its first character.
_BASE64_HINT = f"{_BASE64_CHAR}[A-Z0-9]{_BASE64_CHAR}{{6}}"
# Magic bytes of each supported compression format.
_COMPRESSION_MAGIC = "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01^\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ)"
_TEXT_OR_COMPRESSED = re.compile(
    f"(?:[\\x00 -~]|[\xe2\xef][\x80-\xbf]{{2}}){{12}}|{_COMPRESSION_MAGIC}"
)

ENCODING_HINT = f"{_URL_ESCAPE}|{_UNICODE_ESCAPE}|{_BASE64_HINT}"


@dataclass(frozen=True)
class Layer:
    """The output of one decoding step. ``to_parent`` maps its spans to spans in the parent layer.

    If ``opened`` is false, the layer exceeded the decoding budget and was not decoded further.
    """

    text: str
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None
    parent: Layer | None = None
    opened: bool = True

    def _ancestry(self) -> Iterator[Layer]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to code point offsets in the original text."""
        for layer in self._ancestry():
            start, end = layer.to_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._ancestry()][::-1]


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the original text and all of its decoded layers in breadth-first order.

    Layers are deduplicated by content and source span, which breaks cycles such as an archive that
    contains itself. After ``budget`` decoded characters, layers are yielded with ``opened=False``.
    """
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in _children(layer, lambda: max(budget, 0)):
            digest = hashlib.sha256(child.text.encode(errors="surrogatepass")).digest()
            dedup_key = digest, child.locate(0, len(child.text))
            budget -= len(child.text)
            if not child.text or dedup_key in seen:
                continue
            seen.add(dedup_key)
            if budget < 0:
                yield Layer(
                    child.text, child.encoding, child.to_parent, layer, opened=False
                )
            else:
                queue.append(child)


def _children(layer: Layer, remaining_budget: Callable[[], int]) -> Iterator[Layer]:
    yield from _unescape_lines(
        layer, "url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))
    )
    yield from _unescape_lines(layer, "unicode", _UNICODE_ESCAPE, _decode_escape)
    yield from _decode_base64(layer)
    if layer.parent is not None:
        yield from _decompress_streams(layer, remaining_budget)


def _decode_escape(escape: str) -> str:
    """Decode an escape to one character. Literal invisible characters become an empty string."""
    if escape[0] == "\\":
        return escape[1] if len(escape) == 2 else chr(int(escape[2:].strip("{}"), 16))
    if escape[0] == "&":
        return html.unescape(escape)
    character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
    is_invisible = unicodedata.category(character).startswith("C")
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


def _unescape_lines(
    layer: Layer, encoding: str, pattern: str, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield each line with escapes, decoded in full so that partly escaped secrets are found."""
    text = layer.text
    escape_regex = re.compile(pattern)
    line_end = 0
    while first_match := escape_regex.search(text, line_end):
        pos = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end()) % (len(text) + 1)
        pieces, source_offsets = [], array("q")
        for escape in escape_regex.finditer(text, first_match.start(), line_end):
            pieces.append(text[pos : escape.start()] + decode(escape[0]))
            source_offsets.extend(range(pos, pos + len(pieces[-1])))
            pos = escape.end()
        source_offsets.extend(range(pos, line_end + 1))
        line = "".join(pieces) + text[pos:line_end]
        yield Layer(
            line,
            encoding,
            lambda start, end, offsets=source_offsets: (offsets[start], offsets[end]),
            layer,
        )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Yield base64 runs that decode to text or compressed data, trying all four alignments.

    A run may wrap across lines or start with a path or name that is not part of the payload.
    """
    for run in _BASE64_RUN.finditer(layer.text):
        if not re.search(_BASE64_HINT, run[0]):
            continue
        encoded, source_offsets = re.sub(r"[\r\n=]", "", run[0]), array("q")
        for line in re.finditer(r"[^\r\n=]+", run[0]):
            source_offsets.extend(
                range(run.start() + line.start(), run.start() + line.end())
            )
        source_offsets.append(run.end())
        for skip in range(4):
            aligned = encoded[skip : len(encoded) - ((len(encoded) - skip) % 4 == 1)]
            decoded = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")

            def to_parent(
                start: int, end: int, offsets: array = source_offsets, skip: int = skip
            ) -> Span:
                return (
                    offsets[skip + start * 4 // 3],
                    offsets[skip + (end * 4 + 2) // 3],
                )

            if _TEXT_OR_COMPRESSED.search(decoded):
                yield Layer(decoded, "base64", to_parent, layer)


def _decompress_streams(
    layer: Layer, remaining_budget: Callable[[], int]
) -> Iterator[Layer]:
    """Decompress embedded streams, even if truncated. Decoded spans map to the whole stream."""
    data = memoryview(layer.text.encode("latin-1", "replace"))
    for magic in re.finditer(_COMPRESSION_MAGIC, layer.text):
        if magic.lastgroup == "bzip2":
            decompressor = bz2.BZ2Decompressor()
        elif magic.lastgroup == "xz":
            decompressor = lzma.LZMADecompressor(memlimit=128 << 20)
        else:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            content = decompressor.decompress(
                data[magic.start() :], remaining_budget() + 1
            )
        except (OSError, lzma.LZMAError, zlib.error):
            continue
        stream_span = magic.start(), len(data) - len(decompressor.unused_data)
        yield Layer(
            content.decode("latin-1"),
            magic.lastgroup,
            lambda *_, span=stream_span: span,
            layer,
        )
