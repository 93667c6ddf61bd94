"""The call itself: default handlers, sessions, outcome capture and redaction.

This module runs inside Spark tasks.  It turns one call into the nine response
fields: a reply of any status is data (its status, reason, headers and body),
and an exception is data too (its message, with secrets masked).  Nothing here
retries: a caller that wants retries resends the rows whose outcome says so.
"""

from __future__ import annotations

import time
from datetime import timedelta
from functools import lru_cache
from typing import Any, Callable
from urllib.parse import quote, quote_plus

import requests
from requests.cookies import extract_cookies_to_jar

from rowcall.schema import KNOWN_METHODS

SessionFactory = Callable[[], requests.Session]

MASK = "***"


@lru_cache(maxsize=1024)
def _address(url: str) -> str:
    """``url`` as it is sent, without further params."""
    prepared = requests.PreparedRequest()
    prepared.prepare_url(url, None)
    return prepared.url


def _with_params(address: str, params: dict | None) -> str:
    query = "&".join([f"{quote_plus(name)}={quote_plus(value)}" for name, value in (params or {}).items() if value is not None])
    if not query or not address.lower().startswith("http"):
        return address
    base, mark, fragment = address.partition("#")
    return f"{base}{'&' if '?' in base else '?'}{query}{mark}{fragment}"


class CallSession(requests.Session):
    """A ``requests.Session`` that spends little time of its own on a plain call.

    Millions of calls make the merging of settings that aren't there (cookies,
    credentials, hooks, proxies) cost more than the calls.  What is sent and
    returned is the same; a call or session that has any of these goes the
    usual way.
    """

    def _is_plain(self, params, data, headers) -> bool:
        own = self.trust_env or self.auth or self.params or self.proxies or self.cert or any(self.hooks.values()) or len(self.cookies)
        return (
            not own
            and (data is None or isinstance(data, bytes))
            and {str, type(None)}.issuperset(map(type, (params or {}).values()))
            and None not in (headers or {}).values()
            and None not in self.headers.values()
        )

    def request(self, method, url, params=None, data=None, headers=None, timeout=None, allow_redirects=True, **more):
        if more or not allow_redirects or not isinstance(url, str) or not self._is_plain(params, data, headers):
            return super().request(
                method, url, params=params, data=data, headers=headers, timeout=timeout, allow_redirects=allow_redirects, **more
            )
        prepared = requests.PreparedRequest()
        prepared.prepare_method(method)
        prepared.url = _with_params(_address(url), params)
        prepared.prepare_headers({**self.headers, **(headers or {})})
        prepared.prepare_body(data, None)
        if "@" in prepared.url:
            prepared.prepare_auth(None, url)
        settings = {"stream": self.stream, "timeout": timeout, "verify": self.verify, "cert": None, "proxies": {}}
        start = time.perf_counter()
        response = self.get_adapter(prepared.url).send(prepared, **settings)
        response.elapsed = timedelta(seconds=time.perf_counter() - start)
        if "set-cookie" in response.headers:
            extract_cookies_to_jar(self.cookies, prepared, response.raw)
        if response.is_redirect:
            prepared.prepare_cookies({})
            *history, response = [response, *self.resolve_redirects(response, prepared, **settings)]
            response.history = history
        if not self.stream:
            response.content  # read here, so that a connection lost on the way fails the call
        return response


def new_session(trust_env: bool = False) -> requests.Session:
    """A fresh ``CallSession``: the factory of sessions unless another is set.

    Proxy settings and ``.netrc`` credentials are not read from the
    environment unless ``trust_env`` is set: the lookups cost file reads on
    every call, and an executor's environment is rarely meant to configure a
    job's calls.  Pass ``functools.partial(new_session, trust_env=True)`` as
    the factory to restore them.
    """
    session = CallSession()
    session.trust_env = trust_env
    return session


_factory: SessionFactory = new_session


def use_sessions(factory: SessionFactory) -> None:
    """Make ``factory`` the source of sessions for calls that name none.

    One place to set a proxy, certificates or a test double for whole jobs.
    It is read on the driver when a call step is built.
    """
    global _factory
    _factory = factory


def session_factory(given: SessionFactory | None = None) -> SessionFactory:
    """``given``, or the factory set by ``use_sessions``."""
    return given or _factory


def login_session(
    login_url: str,
    *,
    body: str | None = None,
    token_field: str = "token",
    header: str = "Authorization",
    scheme: str = "Bearer",
    base: SessionFactory | None = None,
    timeout_s: float = 10.0,
) -> SessionFactory:
    """A session factory that logs in once and keeps the token as a default header.

    Each session it makes POSTs ``body`` to ``login_url``, reads ``token_field``
    from the JSON reply and sends ``"<scheme> <token>"`` in ``header`` on every
    later call.  A failed login raises, which fails the task: a job without
    credentials should stop rather than log thousands of 401 rows.
    """
    base = session_factory(base)

    def factory() -> requests.Session:
        session = base()
        reply = session.post(login_url, data=body, timeout=timeout_s)
        reply.raise_for_status()
        token = reply.json()[token_field]
        session.headers[header] = f"{scheme} {token}".strip()
        return session

    return factory


def _timeouts(connect_ms: int, read_ms: int) -> tuple[float, float]:
    return (connect_ms / 1000.0, read_ms / 1000.0)


def _encode(body: str | None) -> bytes | None:
    return None if body is None else body.encode("utf-8")


def header_value(value) -> str | bytes | None:
    """A header value as a recipient would read it (RFC 9110, section 5.5).

    CR, LF and NUL become spaces and surrounding whitespace is dropped, so a
    stray line break or padding in the data can neither inject a header nor
    fail the call.  Text outside Latin-1 is sent as UTF-8 bytes.
    """
    if value is None:
        return None
    if isinstance(value, str) and value.isascii() and value.isprintable():
        return value.strip()
    text = str(value).replace("\r", " ").replace("\n", " ").replace("\0", " ").strip()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.encode("utf-8")
    return text


def prepare_headers(headers: dict | None) -> dict | None:
    if not headers:
        return None
    return {name: header_value(value) for name, value in headers.items() if value is not None}


def send(
    session: requests.Session,
    method: str,
    url: str,
    headers: dict,
    params: dict,
    body: str | None,
    connect_ms: int,
    read_ms: int,
) -> requests.Response:
    """Send one request with a verb matched case-insensitively.

    GET, HEAD and OPTIONS send no body; POST, PUT and DELETE send ``body`` as
    UTF-8 bytes (none when it is NULL).  Any other verb raises
    ``Invalid Method: <VERB>``, which the caller records as an error row.
    """
    verb = (method or "").upper()
    if verb not in KNOWN_METHODS:
        raise ValueError(f"Invalid Method: {verb}")
    data = _encode(body) if verb in ("POST", "PUT", "DELETE") else None
    return session.request(
        verb,
        url,
        headers=prepare_headers(headers),
        params=params or None,
        data=data,
        timeout=_timeouts(connect_ms, read_ms),
        allow_redirects=verb != "HEAD",
    )


def default_row_handler(row, session, url, headers, params, method, connect_ms, read_ms):
    """Per-row handler: sends the row's ``__DATA__`` for POST, PUT and DELETE."""
    return send(session, method, url, headers, params, row.get("__DATA__"), connect_ms, read_ms)


def default_batch_handler(payload, session, url, headers, params, method, connect_ms, read_ms):
    """Batch handler: sends the payload for POST, PUT and DELETE only."""
    return send(session, method, url, headers, params, payload, connect_ms, read_ms)


def _charset(content_type: str | None) -> str:
    if content_type:
        for part in content_type.split(";")[1:]:
            key, _, value = part.strip().partition("=")
            if key.strip().lower() == "charset" and value:
                return value.strip().strip('"')
    return "utf-8"


def _header_lists(response: requests.Response) -> list[tuple[str, list[str]]]:
    """Response headers as lower-case names with every value, in arrival order."""
    merged: dict[str, list[str]] = {}
    raw_headers = getattr(getattr(response, "raw", None), "headers", None)
    if raw_headers is not None and hasattr(raw_headers, "getlist"):
        for name in raw_headers.keys():
            merged.setdefault(name.lower(), []).extend(raw_headers.getlist(name))
    else:
        for name, value in response.headers.items():
            merged.setdefault(name.lower(), []).append(value)
    return list(merged.items())


def response_fields(response: requests.Response) -> tuple:
    """(body, headers, status, reason) of a reply of any status."""
    content = response.content or b""
    try:
        body = content.decode(_charset(response.headers.get("content-type")), errors="replace")
    except LookupError:
        body = content.decode("utf-8", errors="replace")
    reason = response.reason if response.reason else None
    return body, _header_lists(response), int(response.status_code), reason


def secret_variants(values) -> list[str]:
    """Each secret as stored and in its URL-encoded spellings, longest first."""
    out = set()
    for value in values:
        if value:
            out.update((value, quote(value, safe=""), quote_plus(value), quote(value)))
    return sorted((v for v in out if v), key=len, reverse=True)


def redact(text: str | None, variants: list[str]) -> str | None:
    if text is None or not variants:
        return text
    for variant in variants:
        text = text.replace(variant, MASK)
    return text


def error_text(exc: BaseException) -> str:
    """The exception's message, or its class name when it has none."""
    message = str(exc)
    return message if message else type(exc).__name__


def timed_call(fn: Callable[[], Any]) -> tuple[Any, BaseException | None, int]:
    """Run ``fn`` and return (result, exception, elapsed ms on a monotonic clock)."""
    start = time.monotonic()
    try:
        result, failure = fn(), None
    except Exception as exc:
        result, failure = None, exc
    return result, failure, int((time.monotonic() - start) * 1000)
