"""A feed in a local file, and one that fails at first, in place of a server."""

from __future__ import annotations

import json
import os


def replay_fetch(url: str, params: dict, timeout: float) -> str:
    """Serve pages from a recorded feed: ``url`` is a local JSON file holding
    the feed's whole record array, sliced by ``$offset`` and ``$limit``.
    Answers the count request as well."""
    with open(url, encoding="utf-8") as f:
        records = json.load(f)
    if params.get("$select", "").startswith("count("):
        return json.dumps([{"n": str(len(records))}])
    offset, limit = int(params["$offset"]), int(params["$limit"])
    return json.dumps(records[offset: offset + limit])


def guarded_fetch(url: str, params: dict, timeout: float, headers: dict | None = None) -> str:
    """The same feed for callers with the made-up token, asked for the right
    columns and filter.  It refuses each page's first request, and all pages
    from the offset in the file ``{url}.down`` on."""
    if (headers or {}).get("X-App-Token") != "made-up" or (params["$select"], params["$where"]) != ("k,v", "v > 0"):
        raise PermissionError("401")
    with open(f"{url}.log", "a+", encoding="utf-8") as log:
        log.seek(0)
        seen = log.read().split()
        log.write(f"{params['$offset']}\n")
    if str(params["$offset"]) not in seen:
        raise ConnectionError("503")
    if os.path.exists(f"{url}.down"):
        with open(f"{url}.down", encoding="utf-8") as file:
            if int(params["$offset"]) >= int(file.read()):
                raise ConnectionError("503")
    return replay_fetch(url, dict(params, **{"$select": ""}), timeout)
