"""Sessions made for many calls send and return what plain ones do."""

from __future__ import annotations

import io
import itertools
from email.message import Message
from types import SimpleNamespace

import pytest
import requests
from requests.adapters import HTTPAdapter
from urllib3 import HTTPResponse

from rowcall import client
from rowcall.testing import service_session

BASE = "http://api.test"


class Recorder(HTTPAdapter):
    """Keeps what a session sends; answers with a cookie or a redirect where the path asks for one."""

    def __init__(self) -> None:
        super().__init__()
        self.sent = []

    def send(self, request, **settings):
        self.sent.append((request.method, request.url, sorted((k, v) for k, v in request.headers.items()), request.body))
        headers = Message()
        if "/cookie" in request.url:
            headers["Set-Cookie"] = "seen=1; Path=/"
        if "/moved" in request.url:
            headers["Location"] = "http://api.test/echo?moved=1"
        raw = HTTPResponse(io.BytesIO(b"{}"), headers=dict(headers), status=302 if "/moved" in request.url else 200, preload_content=False)
        raw._original_response = SimpleNamespace(msg=headers, isclosed=lambda: True)
        return self.build_response(request, raw)


@pytest.mark.parametrize("verb", ["GET", "POST", "DELETE", "HEAD"])
def test_a_call_session_sends_what_a_plain_session_sends(verb):
    # Made-up addresses: unencoded, with queries, fragments and credentials, after a cookie, and broken ones.
    urls = [
        "http://api.test/a b/é?x=1&y=%7e#part", "http://api.test", " https://API.test:8080/%zz?", "http://me:pw@api.test/x", "http://ü.test/",
        "http://api.test/moved", "http://api.test/cookie", "http://api.test/after", "no-address", "http://", "ftp://api.test/x", "http://*.test/",
    ]
    maps = [({}, {}), ({"accept": "text/plain", "X-A": "é"}, {"q": "ä /?&~", "n": None, "": ""}), ({"bad name\n": "v"}, {"q": "1"})]
    seen = []
    for session in (requests.Session(), client.new_session()):
        session.trust_env = False
        recorder = Recorder()
        for prefix in ("http://", "https://"):
            session.mount(prefix, recorder)
        outcomes = []
        for url, (headers, params), body in itertools.product(urls, maps, (None, "", "é=1")):
            reply, failure, _ = client.timed_call(lambda: client.send(session, verb, url, headers, params, body, 1000, 1000))
            outcomes.append((type(failure), str(failure)) if failure else (client.response_fields(reply), reply.url, len(reply.history)))
            if "/after" in url:
                session.cookies.clear()
        seen.append((outcomes, recorder.sent))
    assert seen[0] == seen[1]


def test_a_plain_call_leaves_out_the_settings_nobody_made(monkeypatch):
    merged = []
    monkeypatch.setattr(requests.Session, "prepare_request", lambda *given: merged.append(given))
    reply = client.send(service_session(), "GET", f"{BASE}/echo", {"x-a": "1"}, {"q": "2"}, None, 1000, 1000)
    assert reply.json()["params"] == {"q": "2"} and not merged
