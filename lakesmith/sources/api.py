"""HTTP API extraction as a distributed map over a table of requests.

Each row of the request table is one GET; tasks call the transport for
their rows in Arrow batches and return ``(status, body, error)`` beside the
request.  The transport is a parameter so jobs can inject a client (and
tests a fake one); the default uses the standard library with a timeout.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The per-batch function runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "status int, body string, error string"
TIMEOUT_SECONDS = 30


def http_get(url: str, headers: dict, params: dict) -> tuple[int, str]:
    """GET with a timeout; HTTP errors raise."""
    query = urllib.parse.urlencode(params or {})
    full = f"{url}?{query}" if query else url
    req = urllib.request.Request(full, headers=headers or {}, method="GET")
    with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS) as resp:
        return resp.status, resp.read().decode("utf-8")


def fetch(requests: DataFrame, transport: Callable[[str, dict, dict], tuple[int, str]] = http_get,
          url_col: str = "endpoint", headers_col: str | None = "headers",
          params_col: str | None = "params", token_col: str | None = "token") -> DataFrame:
    """Add ``status``, ``body`` and ``error`` for each request row.

    ``headers`` and ``params`` are JSON objects as text; a non-null ``token``
    adds a bearer authorisation header.  A failed call fills ``error`` and
    leaves the other rows untouched.
    """
    cols = requests.columns

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, body, error = [], [], []
            for _, row in pdf.iterrows():
                headers = json.loads(row[headers_col]) if headers_col and row.get(headers_col) else {}
                params = json.loads(row[params_col]) if params_col and row.get(params_col) else {}
                if token_col and row.get(token_col):
                    headers["Authorization"] = f"Bearer {row[token_col]}"
                try:
                    s, b = transport(row[url_col], headers, params)
                    status.append(int(s)), body.append(b), error.append(None)
                except Exception as exc:  # the failure is recorded on the row
                    status.append(None), body.append(None), error.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(status=pd.array(status, dtype="Int32"), body=body, error=error)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
    return requests.mapInPandas(call, f"{schema}, {RESPONSE_SCHEMA}").select(*cols, "status", "body", "error")
