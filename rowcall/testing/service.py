"""An in-process test service, mounted as a ``requests`` transport adapter.

Nothing reaches a socket: ``send`` answers from the request alone, so the real
handlers, encoding and capture code run while replies stay pure functions of
what was sent.  Routes (any host):

- ``POST /person``: a profile built from the posted JSON person.
- ``GET /person/{name}/{country}``: the same profile, from the decoded path.
- ``POST /bulk``: the posted JSON array, returned under ``data``.
- ``/echo``: JSON of the method, headers, query params and body received, the
  header ``x-tag`` twice (``a`` then ``b``) and ``x-received-length``.
- ``/status/{code}``: that status with the body ``{"code":<code>}``.
- ``/fail``: raises ``ConnectionError`` reading ``refused: <full URL>``.
- ``/slow/{ms}``: raises ``ReadTimeout`` when ``ms`` exceeds the read timeout
  given, else answers 200.  It never sleeps.
- ``GET /search?q=..&page=..``: ``total``, the number of characters of ``q``, and
  five ``results`` a page: each character's number as ``id`` and itself as ``title``.
- ``POST /jobs``: takes a JSON array of ``{"id", "status"}`` and answers 202 with a
  ``job``.  On the same session ``GET /jobs/{job}`` answers ``running`` twice, then
  ``done`` with one text for each element: ``rejected`` without a status, else
  ``accepted``.
- ``POST /login``: a token for ``Authorization: Bearer <token>``.  With
  ``?lease=short`` it is good for 50 answered ``/private`` calls on its session;
  the next login starts the count again.
- ``POST /strict``: takes a JSON array of ``{"id", "payload"}`` whole, or answers 422
  where a payload isn't text that starts with ``{``.
- ``POST /customers``: 201 and a new ``id`` for ``{"ref", "name"}``; 422 without a name.
- ``GET /parts/{k}`` with the header ``x-run``: a record with an ``etag``.  In run 2,
  keys ending in 0 have changed and those ending in 1 are gone (404).  304 without
  a body where ``if-none-match`` equals the etag.
- ``POST /translate``: ``text`` with each word reversed; 413 for over 1,000 characters.
- ``/private``: 401 without the token; with it, 200 and the number of
  ``/private`` calls made through this adapter (one adapter per session).
- anything else: 200 with an ``allow`` header and an empty body.
"""

from __future__ import annotations

import io
import json
import math
import re
import threading
import time
from collections import Counter
from http import HTTPStatus
from urllib.parse import parse_qsl, unquote, urlsplit

import requests
from requests.adapters import HTTPAdapter
from urllib3 import HTTPHeaderDict, HTTPResponse

from rowcall.client import new_session

TOKEN = "test-token-7f3a"
ALLOW = "GET, POST, PUT, DELETE, HEAD, OPTIONS"
PROFILE_AGE = 25
PROFILE_SALARY = 25000
HITS_PER_PAGE = 5
POLLS_WHILE_RUNNING = 2
CALLS_PER_SHORT_LEASE = 50
MAX_TRANSLATED_CHARS = 1000


def _json(value) -> bytes:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode("utf-8")


def _text(value) -> str:
    return value.decode("utf-8", errors="replace") if isinstance(value, bytes) else value


def _profile(full_name, country) -> bytes:
    return _json({"data": {"age": PROFILE_AGE, "country": country, "full_name": full_name, "salary": PROFILE_SALARY}})


class TestService(HTTPAdapter):
    """Transport adapter that answers every request in process."""

    def __init__(self) -> None:
        super().__init__()
        self.private_calls = 0
        self.lease = math.inf
        self.jobs: dict[str, list] = {}  # by number: polls so far, results
        self._build = HTTPAdapter()

    def send(self, request, stream=False, timeout=None, verify=True, cert=None, proxies=None):
        parts = urlsplit(request.url)
        segments = [unquote(s, encoding="utf-8", errors="strict") for s in parts.path.split("/")[1:]]
        method = (request.method or "").upper()
        body = request.body
        if isinstance(body, str):
            body = body.encode("utf-8")
        read_s = timeout[1] if isinstance(timeout, tuple) else timeout
        route = segments[0] if segments else ""
        has_token = _text(request.headers.get("Authorization")) == f"Bearer {TOKEN}"

        if route == "person" and len(segments) == 1 and method == "POST":
            try:
                person = json.loads(body.decode("utf-8")) if body is not None else None
            except ValueError:
                person = None
            if not isinstance(person, dict):
                return self._reply(request, 400, _json({"error": "expected a JSON object"}))
            first = person.get("first_name") or ""
            last = person.get("last_name") or ""
            return self._reply(request, 200, _profile(f"{first}{last}", person.get("country")))
        if route == "person" and len(segments) == 3 and method == "GET":
            return self._reply(request, 200, _profile(segments[1], segments[2]))
        if route == "bulk" and method == "POST":
            try:
                items = json.loads(body.decode("utf-8")) if body is not None else None
            except ValueError:
                items = None
            if not isinstance(items, list):
                return self._reply(request, 400, _json({"error": "expected a JSON array"}))
            return self._reply(request, 200, _json({"data": items}))
        if route == "echo":
            received = body.decode("utf-8", errors="replace") if body is not None else None
            echo = {
                "body": received,
                "headers": {k.lower(): _text(v) for k, v in request.headers.items()},
                "method": method,
                "params": dict(parse_qsl(parts.query, keep_blank_values=True)),
            }
            extra = [("x-tag", "a"), ("x-tag", "b"), ("x-received-length", str(len(body or b"")))]
            return self._reply(request, 200, _json(echo), extra)
        if route == "status" and len(segments) == 2 and segments[1].isdigit():
            code = int(segments[1])
            return self._reply(request, code, _json({"code": code}))
        if route == "fail":
            raise requests.exceptions.ConnectionError(f"refused: {request.url}", request=request)
        if route == "slow" and len(segments) == 2 and segments[1].isdigit():
            ms = int(segments[1])
            if read_s is not None and ms > read_s * 1000:
                raise requests.exceptions.ReadTimeout(
                    f"read timed out after {read_s:g} s: {request.url}", request=request
                )
            return self._reply(request, 200, _json({"waited_ms": ms}))
        if route == "search" and method == "GET":
            asked = dict(parse_qsl(parts.query, keep_blank_values=True))
            text, first = asked.get("q", ""), HITS_PER_PAGE * (int(asked.get("page", 1)) - 1)
            hits = [{"id": i, "title": c} for i, c in enumerate(text[first : first + HITS_PER_PAGE], first + 1)]
            return self._reply(request, 200, _json({"total": len(text), "results": hits}))
        if route == "jobs" and len(segments) == 1 and method == "POST":
            job = str(len(self.jobs) + 1)
            self.jobs[job] = [0, ["accepted" if x.get("status") is not None else "rejected" for x in json.loads(body)]]
            return self._reply(request, 202, _json({"job": job}))
        if route == "jobs" and len(segments) == 2 and method == "GET" and segments[1] in self.jobs:
            job = self.jobs[segments[1]]
            job[0] += 1
            done = job[0] > POLLS_WHILE_RUNNING
            return self._reply(request, 200, _json({"state": "done", "data": job[1]} if done else {"state": "running"}))
        if route == "strict" and method == "POST":
            payloads = [record["payload"] for record in json.loads(body)]
            taken = all(p is not None and p.startswith("{") for p in payloads)
            return self._reply(request, 200 if taken else 422, _json({"taken": len(payloads) if taken else 0}))
        if route == "customers" and method == "POST":
            customer = json.loads(body)
            if customer.get("name") is None:
                return self._reply(request, 422, _json({"error": "a name is needed"}))
            return self._reply(request, 201, _json({"id": f"c-{customer['ref']}"}))
        if route == "parts" and len(segments) == 2 and method == "GET":
            return self._part(request, segments[1], _text(request.headers.get("x-run")) == "2")
        if route == "translate" and method == "POST":
            text = json.loads(body)["text"]
            if len(text) > MAX_TRANSLATED_CHARS:
                return self._reply(request, 413, _json({"error": "text too long"}))
            return self._reply(request, 200, _json({"text": re.sub(r"[^ \t\r\n]+", lambda word: word[0][::-1], text)}))
        if route == "login" and method == "POST":
            if "lease=short" in parts.query:
                self.private_calls, self.lease = 0, CALLS_PER_SHORT_LEASE
            return self._reply(request, 200, _json({"token": TOKEN}))
        if route == "private":
            if not has_token or self.private_calls >= self.lease:
                return self._reply(request, 401, _json({"error": "unauthorized"}))
            self.private_calls += 1
            return self._reply(request, 200, _json({"calls": self.private_calls}))
        return self._reply(request, 200, b"", [("allow", ALLOW)], content_type=None)

    def _part(self, request, key: str, second_run: bool):
        if second_run and key.endswith("1"):
            return self._reply(request, 404, _json({"error": "no such part"}))
        version = 2 if second_run and key.endswith("0") else 1
        etag = f'"{key}-{version}"'
        if _text(request.headers.get("if-none-match")) == etag:
            return self._reply(request, 304, b"", [("etag", etag)])
        return self._reply(request, 200, _json({"part": int(key), "version": version}), [("etag", etag)])

    def _reply(self, request, status, body, extra=(), content_type="application/json; charset=utf-8"):
        headers = HTTPHeaderDict()
        if content_type:
            headers.add("content-type", content_type)
        for name, value in extra:
            headers.add(name, value)
        if request.method and request.method.upper() == "HEAD":
            body = b""
        headers.add("content-length", str(len(body)))
        try:
            reason = HTTPStatus(status).phrase
        except ValueError:
            reason = None
        raw = HTTPResponse(
            body=io.BytesIO(body),
            headers=headers,
            status=status,
            reason=reason,
            preload_content=False,
            decode_content=False,
        )
        return self._build.build_response(request, raw)

    def close(self) -> None:
        self._build.close()


class InFlightService(TestService):
    """A TestService that shows how many calls overlap.

    Each call is held ``hold_ms`` before it is answered, and the reply header
    ``x-in-flight`` tells how many calls of the same host, method and first
    path segment were in flight in this process when it started (a task runs
    in one process, so this is the task's own concurrency).  A dry run with
    it shows what a pool size does to each route of a service.
    """

    # Shared by the sessions of all threads; made in the worker on first use
    # (``setdefault`` is atomic), since a lock cannot travel to it.
    _shared: dict = {}

    def __init__(self, hold_ms: int = 5) -> None:
        super().__init__()
        self.hold_s = hold_ms / 1000.0

    def send(self, request, stream=False, timeout=None, verify=True, cert=None, proxies=None):
        parts = urlsplit(request.url)
        route = (parts.hostname, request.method, parts.path.lstrip("/").split("/")[0])
        lock = self._shared.setdefault("lock", threading.Lock())
        in_flight = self._shared.setdefault("in_flight", Counter())
        with lock:
            in_flight[route] += 1
            overlapping = in_flight[route]
        try:
            time.sleep(self.hold_s)
            response = super().send(request, stream, timeout, verify, cert, proxies)
        finally:
            with lock:
                in_flight[route] -= 1
        response.headers["x-in-flight"] = str(overlapping)
        response.raw.headers.add("x-in-flight", str(overlapping))
        return response


def in_flight_session(hold_ms: int = 5) -> requests.Session:
    """A session answered by an ``InFlightService`` for every host."""
    session = requests.Session()
    session.trust_env = False
    service = InFlightService(hold_ms)
    session.mount("http://", service)
    session.mount("https://", service)
    return session


def service_session() -> requests.Session:
    """A session whose every call, to any host, is answered by a fresh TestService."""
    session = new_session()
    service = TestService()
    session.mount("http://", service)
    session.mount("https://", service)
    return session

