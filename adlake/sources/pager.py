"""Paging through one ad API edge for one account.

The pager asks a transport for one page at a time. Each reply is handled by the first rule that applies:

* a reply that is not JSON (by content type) is read only as an error; if its body does not parse, the
  request is retried;
* an error whose message starts with an overload message, while the page size is above 1, halves the page
  size (rounded down) for this and later pages; this is not counted as a retry;
* any other API error fails the request (``is_transient`` is ignored);
* a transport I/O failure fails the request at once as a connection error;
* anything else is retried with no delay; the seventh failure in one request is final;
* a page with no ``paging`` or empty ``data`` is the last one; ``paging.cursors.after`` continues by cursor;
  a ``paging.next`` link with an ``offset`` continues by offset, advanced by the rows received; a page
  with neither is treated as the last one;
* a body that is a single object (no ``data``) is one row.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlparse

from adlake.functions.shipping import ship_by_value
from adlake.sources.replies import MAX_ATTEMPTS, SHRINK_MESSAGE_PREFIXES

ship_by_value(__name__)


@dataclass
class Reply:
    status: int
    content_type: str
    body: str


# A transport takes a request (path and query parameters) and returns the reply.
Transport = Callable[[dict], Reply]


class ApiError(Exception):
    pass


class ConnectionFailed(OSError):
    pass


@dataclass
class PageResult:
    rows: list = field(default_factory=list)  # (call, page_limit, pos, item JSON text)
    calls: int = 0
    limits: list = field(default_factory=list)
    error: str | None = None
    outcome: str = "complete"


def _decode(reply: Reply):
    """(kind, payload): ('error', message), ('unreadable', None) or ('page', parsed object)."""
    try:
        body = json.loads(reply.body)
    except (TypeError, ValueError):
        body = None
    if isinstance(body, dict) and "error" in body:
        err = body["error"]
        return "error", (err.get("message") if isinstance(err, dict) else str(err))
    if not (reply.content_type or "").lower().startswith("application/json") or not isinstance(body, dict):
        return "unreadable", None
    return "page", body


def page_through(transport: Transport, path: str, params: dict, limit: int) -> PageResult:
    """Read every page of ``path`` through ``transport``; see the module notes for the rules."""
    result = PageResult()
    after = None
    offset = None
    failures = 0
    page = 0
    while True:
        query = dict(params, limit=limit)
        if after is not None:
            query["after"] = after
        if offset is not None:
            query["offset"] = offset
        result.calls += 1
        result.limits.append(limit)
        try:
            reply = transport({"path": path, "params": query})
        except OSError as exc:
            result.error, result.outcome = f"connection: {exc}", "failed"
            return result
        except Exception as exc:
            failures += 1
            if failures >= MAX_ATTEMPTS:
                result.error, result.outcome = f"{type(exc).__name__}: {exc}", "failed"
                return result
            continue
        kind, payload = _decode(reply)
        if kind == "error":
            message = payload or ""
            if limit > 1 and any(message.startswith(p) for p in SHRINK_MESSAGE_PREFIXES):
                limit //= 2
                continue
            result.error, result.outcome = message, "failed"
            return result
        if kind == "unreadable":
            failures += 1
            if failures >= MAX_ATTEMPTS:
                result.error, result.outcome = "unreadable reply", "failed"
                return result
            continue
        body = payload
        data = body.get("data")
        if not isinstance(data, list):
            result.rows.append((result.calls - 1, limit, 0, json.dumps(body, ensure_ascii=False)))
            return result
        for pos, item in enumerate(data):
            result.rows.append((result.calls - 1, limit, pos, json.dumps(item, ensure_ascii=False)))
        paging = body.get("paging")
        if not paging or not data:
            return result
        cursors = paging.get("cursors") if isinstance(paging, dict) else None
        if isinstance(cursors, dict) and cursors.get("after"):
            after = cursors["after"]
        elif isinstance(paging, dict) and paging.get("next") and "offset" in parse_qs(urlparse(paging["next"]).query):
            offset = (offset or 0) + len(data)
        else:
            return result
        page += 1


def replay_transport(replies: list[Reply]) -> Transport:
    """Transport that answers the k-th call with the k-th recorded reply (an I/O error when exhausted)."""
    it: Iterator[Reply] = iter(replies)

    def send(_request: dict) -> Reply:
        try:
            return next(it)
        except StopIteration:
            raise ConnectionFailed("no more recorded replies") from None

    return send
