"""Fetching documents over HTTP from executors.

``fetch_all`` sends one GET per request row inside ``mapInPandas`` tasks.
At most ``max_parallel`` tasks run, which caps the requests in flight
against one service.  Transient outcomes (429, 5xx, time-outs, dropped
connections) are retried with exponential back-off up to ``attempts``
times; other outcomes, including a host that does not resolve, are final.

The transport is injectable: any picklable ``transport(url, timeout)``
returning ``(status, body, error)``.  The default uses the standard library,
is defined inside the task function and needs nothing installed on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
]

Transport = Callable[[str, float], tuple]


def fetch_all(requests: DataFrame, url_col: str = "url", transport: Transport | None = None,
              timeout: float = 10.0, attempts: int = 3, backoff: float = 0.5,
              max_parallel: int = 32, counter=None) -> DataFrame:
    """One GET per row of ``requests``; adds status, body, fetched_at, attempts and error.

    ``counter`` (an accumulator) is increased once per request sent.
    """
    schema = T.StructType(requests.schema.fields + FETCH_FIELDS)

    def run(batches):
        import datetime
        import http.client
        import socket
        import time
        import urllib.error
        import urllib.request

        def standard_transport(url, limit):
            try:
                req = urllib.request.Request(url, headers={"Accept": "application/json"})
                try:
                    answer = urllib.request.urlopen(req, timeout=limit)
                except urllib.error.HTTPError as e:
                    answer = e
                with answer:
                    return answer.status, answer.read().decode("utf-8", "replace"), None
            except urllib.error.URLError as e:
                final = isinstance(e.reason, socket.gaierror)
                return None, None, ("final " if final else "") + f"{type(e.reason).__name__}: {e.reason}"
            except (OSError, ValueError, http.client.HTTPException) as e:
                return None, None, f"{type(e).__name__}: {e}"

        send = transport or standard_transport

        def transient(status, error):
            if status is None:
                return error is not None and not error.startswith("final ")
            return status == 429 or status >= 500

        for pdf in batches:
            results = {"status": [], "body": [], "fetched_at": [], "attempts": [], "error": []}
            for url in pdf[url_col]:
                tries = 0
                while True:
                    tries += 1
                    if counter is not None:
                        counter.add(1)
                    status, body, error = send(url, timeout)
                    if not transient(status, error) or tries >= attempts:
                        break
                    time.sleep(backoff * 2 ** (tries - 1))
                results["status"].append(status)
                results["body"].append(body)
                results["fetched_at"].append(datetime.datetime.now(datetime.timezone.utc))
                results["attempts"].append(tries)
                results["error"].append(error)
            out = pdf.copy()
            out["status"] = [None if s is None else int(s) for s in results["status"]]
            out["status"] = out["status"].astype("Int32")
            out["body"] = results["body"]
            out["fetched_at"] = results["fetched_at"]
            out["attempts"] = results["attempts"]
            out["error"] = results["error"]
            yield out

    spread = requests.repartition(max_parallel) if max_parallel else requests
    return spread.mapInPandas(run, schema)
