"""Parse archived HTTP responses and extract the text, title and links of HTML pages."""

import re
import zlib
from contextlib import suppress
from html import unescape
from typing import NamedTuple

from candlemill.llm.warc import Headers, parse_headers

_MAX_DECOMPRESSED_BYTES = 256 << 20

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,}")

# No pattern backtracks or scans past the next tag, so even malformed markup parses in linear time.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+"""
_HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(/?[a-zA-Z!?][^\s/<>]*+)({_ATTRIBUTES})>")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Elements that start a new line, and the URL attribute of each linking element.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
)
_LINE_BREAK_TAGS = {
    f"{slash}{name}" for name in _BLOCK_TAGS.split() for slash in ("", "/")
}
_LINK_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded ``payload``."""

    status_line: str
    headers: Headers
    payload: bytes


class Page(NamedTuple):
    """A page's visible text (one line per block element), title, meta tags and links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_response(block: bytes) -> Response:
    """Parse an HTTP response. A non-HTTP block is returned whole as the payload."""
    if not block.startswith(b"HTTP/"):
        return Response("", [], block)
    head, payload, *_ = *_HEAD_END.split(block, 1), b""
    status_line, *lines = head.decode("latin-1").split("\n")
    return Response(status_line.strip(), parse_headers(lines), payload)


def read_page(response: Response) -> Page | None:
    """Extract the page from an HTML or plain-text response.

    Return None for other content types or if the body can't be decompressed.
    """
    headers = {name.lower(): value.lower() for name, value in response.headers}
    content_type = headers.get("content-type", "text/html")
    body = response.payload
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _dechunk_body(body)
    if headers.get("content-encoding", "") not in ("", "identity"):
        body = _decompress_body(body)
    if body is None:
        return None
    text = _decode_body(body, content_type)
    return parse_html(text) if "html" in content_type else Page(text, None, [], [])


def parse_html(html: str) -> Page:
    """Parse an HTML page, tolerating malformed markup."""
    parts = _TAG.split(_HIDDEN_MARKUP.sub("", html))
    fragments = [parts[0]]
    title = None
    metas = []
    links = []
    for tag, attributes, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        fragments += ("\0", text) if tag in _LINE_BREAK_TAGS else (text,)
        if tag in _LINK_ATTRIBUTE_BY_TAG:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTE_BY_TAG[tag]):
                path = f"{tag.upper()}@/{_LINK_ATTRIBUTE_BY_TAG[tag]}"
                anchor_text = _normalise_whitespace(text) if tag == "a" else ""
                links.append({"path": path, "url": url, "text": anchor_text})
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalise_whitespace(text)
    lines = map(_normalise_whitespace, filter(None, "".join(fragments).split("\0")))
    return Page("\n".join(filter(None, lines)), title, metas, links)


def _normalise_whitespace(text: str) -> str:
    text = _unescape_html(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("&#0", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it isn't validly chunked.

    Crawlers often dechunk the body but keep its ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return body


def _decompress_body(body: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(wbits=47)
    with suppress(zlib.error):
        body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    return body if decompressor.eof else None


def _decode_body(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    if charset_match:
        with suppress(LookupError, UnicodeError):
            return body.decode(charset_match[1], errors="replace")
    return body.decode(errors="replace")
