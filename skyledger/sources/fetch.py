"""Fetching current weather for a table of places, on executors.

A *transport* is a function ``query -> (status, body)``. The HTTP transport
below calls a weather API; tests pass an in-process one. Fetched responses are
checkpointed right away, because re-evaluating the plan would fetch again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import parse_body, reject_reason
from skyledger.operators.ids import assign_ids, max_id
from skyledger.session import checkpointed
from skyledger.sources.warehouse import Warehouse

Transport = Callable[[str], tuple[int, str]]

#: Status of a request that got no response.
NO_RESPONSE = 0

FETCHED_SCHEMA = ("location_id bigint, location string, status int, body string, "
                  "fetched_at timestamp")


def http_transport(base_url: str, api_key: str, units: str = "metric", lang: str = "pt_br",
                   timeout_s: float = 10.0) -> Transport:
    """GET ``base_url?q=<query>&appid=<key>&units=..&lang=..``; the key stays in the
    closure and is never stored with the responses. Where no response came (timeout,
    refused or broken connection), the status is ``NO_RESPONSE`` and the body says why."""
    def fetch(query: str) -> tuple[int, str]:
        import http.client
        import urllib.error
        import urllib.parse
        import urllib.request

        params = urllib.parse.urlencode({"q": query, "appid": api_key, "units": units,
                                         "lang": lang})
        try:
            with urllib.request.urlopen(f"{base_url}?{params}", timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as err:
            return NO_RESPONSE, f"{type(err).__name__}: {err}"
    return fetch


def fetch_responses(locations: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """One response per active place, fetched in as many tasks at a time as
    ``partitions`` says (the cluster's default parallelism if not given)."""
    def fetch_batches(batches):
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for query in pdf["query"]:
                status, body = transport(query)
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame({"location_id": pdf["location_id"], "location": pdf["query"],
                                "status": statuses, "body": bodies, "fetched_at": times})

    active = locations.filter(F.col("active")).select("location_id", "query")
    active = active.repartition(partitions or locations.sparkSession.sparkContext.defaultParallelism)
    return active.mapInPandas(fetch_batches, FETCHED_SCHEMA)


def open_places(locations: DataFrame, responses: DataFrame, run_id: int) -> DataFrame:
    """Active places that have no accepted response of the run yet."""
    reason = reject_reason("status", "body", F.col("_v"))
    answered = (responses.where(F.col("run_id") == run_id).withColumn("_v", parse_body("body"))
                .where(reason.isNull()).select(F.col("location").alias("query")).distinct())
    return locations.where("active").join(answered, "query", "left_anti").select(locations.columns)


def fetch_to_bronze(locations: DataFrame, transport: Transport, warehouse: Warehouse, run_id: int,
                    partitions: int | None = None, table: str = "raw_responses",
                    retries: int = 2, wait_s: float = 300.0) -> DataFrame:
    """Fetch every active place and append all responses, with status and receipt time,
    to the warehouse's raw response table; returns the run's rows.

    Places without an accepted response are asked again up to ``retries`` times, after
    ``wait_s`` seconds each. What a run has received is stored before it waits, so one
    that stopped and starts again under the same ``run_id`` asks only for places still
    open. Response ids continue after the largest stored one.
    """
    run = int(run_id)
    for attempt in range(retries + 1):
        stored = warehouse.read(table, schemas.RAW_RESPONSES)
        still_open = checkpointed(open_places(locations, stored, run))
        if still_open.isEmpty():
            break
        if attempt:
            time.sleep(wait_s)
        # Fetched rows are checkpointed at once, so later stages never fetch again.
        fetched = checkpointed(fetch_responses(still_open, transport, partitions))
        rows = assign_ids(fetched, ["location_id"], max_id(stored, "response_id"), id_col="response_id",
                          checkpointed_input=True).withColumn("run_id", F.lit(run).cast("bigint"))
        warehouse.append(rows.select(*schemas.RAW_RESPONSES.fieldNames()), table)
    return warehouse.read(table, schemas.RAW_RESPONSES).where(F.col("run_id") == run)
